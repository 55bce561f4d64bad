"""Compute values once per distinct term in the corpus and sum them per document."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    log2,
    octet_length,
    zeroifnull,
)

from shelfrank.llm.tables import (
    ROW_KEY,
    replicate_rows,
    text_key,
    select_texts,
    sanitise_text,
)
from shelfrank.llm.text.ragged import LARGE_CHUNK_BYTES, RaggedArray, rechunk_batches
from shelfrank.llm.text.words import Terms

Splitter = Callable[[RaggedArray], Terms]

# These limits cap the lookup table sent to every task at 32 MB of terms, plus their values.
MAX_FREQUENT_TERMS = 1_000_000
_MAX_FREQUENT_TERM_BYTES = 32


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``term``, as bytes, with its number of ``occurrences`` across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, LARGE_CHUNK_BYTES):
            terms = split(RaggedArray.of_bytes(batch["text"]))
            occurrences = np.bincount(terms.occurrences.values)
            yield pa.record_batch(
                {"term": terms.distinct.cast(pa.binary()), "n": occurrences}
            )

    partial_counts = docs.select(sanitise_text()).mapInArrow(
        count_partition, "term binary, n bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("occurrences"))


def sum_by_document(
    docs: DataFrame,
    split: Splitter,
    lexicon: DataFrame,
    value_cols: Sequence[str],
    max_frequent: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Return ``n_bytes``, ``n_terms`` and the sum (a double) of each of ``value_cols`` over each document's terms.

    ``lexicon`` is a materialised table with ``term``, ``occurrences`` and the value columns. Terms
    missing from it contribute zero. The most frequent terms are joined map-side to avoid skew from
    hot keys. Per-document frequencies of the remaining terms go through a shuffle join with the
    lexicon. The cutoff between the two joins doesn't affect the result.
    """
    is_frequent = _frequent_term_condition(lexicon, max_frequent)
    lexicon = lexicon.withColumns(
        {name: col(name).cast("double") for name in value_cols}
    )
    frequent = (
        lexicon.where(is_frequent)
        .select("term", *value_cols)
        .toArrow()
        .combine_chunks()
    )
    rare = lexicon.where(~is_frequent).select(
        "term", *(col(name).alias(f"each_{name}") for name in value_cols)
    )

    schema = "doc_id bigint, text_key bigint, term binary, frequency bigint, totals array<double>"
    partial_aggs = select_texts(docs, text_key()).mapInArrow(
        partial(_join_frequent, split=split, frequent=frequent), schema
    )
    # Totals rows have a null term. Salt their join key to avoid skew, using a value that no text can contain.
    salted_key = concat(lit(b"\xff"), F.hash(*ROW_KEY).cast("string").cast("binary"))
    joined = partial_aggs.withColumn("term", coalesce("term", salted_key)).join(
        rare, "term", "left"
    )

    copies = F.count("totals")
    totals = col("totals")
    sums = [
        (
            F.max(totals[i])
            + zeroifnull(F.sum(col("frequency") * col(f"each_{name}"))) / copies
        ).alias(name)
        for i, name in enumerate(value_cols, start=2)
    ]
    sizes = [
        F.max(totals[i]).cast("bigint").alias(name)
        for i, name in enumerate(("n_bytes", "n_terms"))
    ]
    return replicate_rows(
        joined.groupBy(*ROW_KEY).agg(copies.alias("copies"), *sizes, *sums)
    )


def _frequent_term_condition(lexicon: DataFrame, max_terms: int) -> Column:
    """Build a predicate for up to ``max_terms`` of the most frequent short terms, using a histogram to avoid a sort."""
    is_short = octet_length("term") <= _MAX_FREQUENT_TERM_BYTES
    frequency_bucket = floor(log2("occurrences") * 4)
    condition, total = lit(False), 0
    for bucket, count in sorted(
        lexicon.where(is_short).groupBy(frequency_bucket).count().collect(),
        reverse=True,
    ):
        total += count
        if total <= max_terms:
            condition = is_short & (frequency_bucket >= bucket)
    return condition


def _join_frequent(
    batches: Iterator[pa.RecordBatch], split: Splitter, frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """For each document, yield one totals row for its frequent terms and one frequency row per remaining term."""
    frequent_terms = frequent["term"].cast(pa.large_binary()).combine_chunks()
    frequent_values = [
        np.append(column.to_numpy(), 0.0) for column in frequent.columns[1:]
    ]
    column_names = [*ROW_KEY, "term", "frequency", "totals"]
    for batch in rechunk_batches(batches, LARGE_CHUNK_BYTES):
        texts = RaggedArray.of_bytes(batch["text"])
        keys = batch.select(ROW_KEY)
        terms = split(texts)
        term_ids = terms.occurrences
        lookup_indices = (
            pc.index_in(terms.distinct, frequent_terms)
            .fill_null(len(frequent_terms))
            .to_numpy()
        )

        sums = [
            term_ids.sums(values[lookup_indices][term_ids.values], np.float64)
            for values in frequent_values
        ]
        totals = np.column_stack([texts.lengths, term_ids.lengths, *sums])
        totals = RaggedArray.of_lengths(
            totals.ravel(), np.full(len(batch), totals.shape[1])
        ).to_lists(np.float64)
        null_term_cols = [
            pa.nulls(len(batch), pa.binary()),
            pa.nulls(len(batch), pa.int64()),
        ]
        yield pa.record_batch([*keys.columns, *null_term_cols, totals], column_names)

        rare_positions = np.flatnonzero(
            (lookup_indices == len(frequent_terms))[term_ids.values]
        )
        doc_indices = np.searchsorted(term_ids.offsets, rare_positions, "right") - 1
        pairs, frequencies = np.unique(
            doc_indices << 32 | term_ids.values[rare_positions], return_counts=True
        )
        rare_terms = terms.distinct.take(pairs & 0xFFFFFFFF).cast(pa.binary())
        null_totals = pa.nulls(len(pairs), totals.type)
        yield pa.record_batch(
            [*keys.take(pairs >> 32).columns, rare_terms, frequencies, null_totals],
            column_names,
        )
