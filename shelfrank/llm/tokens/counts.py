"""Count tokens per document without materialising the documents' token ids."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.llm.tables import stored
from shelfrank.llm.terms import MAX_FREQUENT_TERMS, count_terms, sum_by_document
from shelfrank.llm.text.ragged import LARGE_CHUNK_BYTES, rechunk_batches
from shelfrank.llm.tokens.pair_index import count_pieces
from shelfrank.llm.tokens.pretokens import Pretokenizer
from shelfrank.llm.tokens.vocabulary import Vocabulary


def count_pretoken_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct pre-token as ``term``, with its corpus ``occurrences`` and token count (``pieces``)."""

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, LARGE_CHUNK_BYTES, "term"):
            yield batch.append_column(
                "pieces", pa.array(count_pieces(batch["term"], vocabulary))
            )

    pretokens = count_terms(docs, Pretokenizer(vocabulary.special_ids))
    return pretokens.mapInArrow(
        add_piece_counts, "term binary, occurrences bigint, pieces bigint"
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, max_frequent: int = MAX_FREQUENT_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row. Counts match ``encoding.encode``.

    Token counts are computed once per distinct pre-token in the corpus, joined to each document's
    pre-tokens and summed. Up to ``max_frequent`` counts are broadcast for the join, and the rest
    are shuffled. Null or empty text has 0 bytes and 0 tokens. Duplicate rows and rows with
    duplicate or null ids are counted separately.
    """
    piece_counts = stored(count_pretoken_pieces(docs, vocabulary))
    doc_totals = sum_by_document(
        docs,
        Pretokenizer(vocabulary.special_ids),
        piece_counts,
        ["pieces"],
        max_frequent,
    )
    return doc_totals.select(
        "doc_id", "n_bytes", col("pieces").cast("bigint").alias("n_tokens")
    )
