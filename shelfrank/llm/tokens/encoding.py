"""Encode documents to token ids and decode them back to text. Neither requires a shuffle."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.llm.tables import select_texts
from shelfrank.llm.text.ragged import (
    LARGE_CHUNK_BYTES,
    SMALL_CHUNK_BYTES,
    RaggedArray,
    split_row_ranges,
    rechunk_batches,
)
from shelfrank.llm.tokens.pair_index import merge_pairs
from shelfrank.llm.tokens.pretokens import Pretokenizer
from shelfrank.llm.tokens.vocabulary import Vocabulary

_ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each row, matching the ``tokenizers`` library's output.

    No tokens are added and there is no truncation or padding, so null or empty text has no ids.
    Special token strings in the text are encoded as those tokens. Duplicate rows are preserved.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode_batches(batches, vocabulary):
            yield pa.record_batch(_encoded_columns(batch, ids))

    return select_texts(docs).mapInArrow(encode_partition, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = batch["ids"]
            ids = RaggedArray.of_lengths(
                id_lists.flatten().fill_null(-1).to_numpy(),
                id_lists.value_lengths().fill_null(0),
            )
            is_valid = (ids.values >= 0) & (ids.values < len(vocabulary))
            texts = decode_ids(
                RaggedArray.of_lengths(ids.values[is_valid], ids.sums(is_valid)),
                vocabulary,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids_df = encoded.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return ids_df.mapInArrow(decode_partition, "doc_id bigint, text string")


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in a single pass to verify the round trip before the ids are used.

    Returns the columns of ``encode`` plus ``ids_sha256`` (the digest of the ids as little-endian
    32-bit integers), the ``decoded`` text, and ``lossless`` (whether it equals the input text).
    """

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode_batches(batches, vocabulary):
            decoded = decode_ids(ids, vocabulary)
            validation_cols = {
                "ids_sha256": [
                    hashlib.sha256(row.astype("<u4")).hexdigest() for row in ids
                ],
                "decoded": decoded,
                "lossless": pc.equal(decoded, batch["text"]),
            }
            yield pa.record_batch(_encoded_columns(batch, ids) | validation_cols)

    return select_texts(docs).mapInArrow(
        round_trip_partition,
        f"{_ENCODED_SCHEMA}, ids_sha256 string, decoded string, lossless boolean",
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Encode each text to token ids, using a single pair index over the batch's deduplicated pre-tokens."""
    pretokens = Pretokenizer(vocabulary.special_ids)(RaggedArray.of_bytes(texts))
    return merge_pairs(pretokens.distinct, vocabulary).spell(pretokens.occurrences)


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Encode a partition in large batches, and yield the rows with their token ids in small batches."""
    for batch in rechunk_batches(batches, LARGE_CHUNK_BYTES):
        ids = encode_texts(batch["text"], vocabulary)
        for (start, end), chunk in zip(
            split_row_ranges(ids.offsets, SMALL_CHUNK_BYTES),
            ids.parts(SMALL_CHUNK_BYTES),
            strict=True,
        ):
            yield batch.slice(start, end - start), chunk


def decode_ids(ids: RaggedArray, vocabulary: Vocabulary) -> pa.StringArray:
    text_bytes = vocabulary.spellings.spell(ids)
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in text_bytes], pa.string()
    )


def _encoded_columns(batch: pa.RecordBatch, ids: RaggedArray) -> dict:
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": ids.lengths,
        "ids": ids.to_lists(np.int32),
    }
