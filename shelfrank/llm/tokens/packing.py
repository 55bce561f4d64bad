"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing.

Follows "Fewer Truncations Improve Language Modeling" (Ding et al., 2024): only documents longer
than a sequence are split, and a segment tree finds the best-fitting sequence for each segment.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from shelfrank.llm.tables import LONG_VALUE_OPTIONS, select_texts
from shelfrank.llm.text.ragged import (
    LARGE_CHUNK_BYTES,
    RaggedArray,
    matrix_to_binary,
    lengths_to_offsets,
    concat_ranges,
    rechunk_batches,
)
from shelfrank.llm.tokens.encoding import encode_texts
from shelfrank.llm.tokens.vocabulary import Vocabulary
from shelfrank.session import with_shuffle_cleanup

SEQUENCE_LENGTH = 2048
SEQUENCE_SCHEMA = (
    "shard int, sequence bigint, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)

_BYTES_PER_ROW = 32
_SEQUENCES_PER_BATCH = 256


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = SEQUENCE_LENGTH,
    shard_bytes: int = LARGE_CHUNK_BYTES,
) -> DataFrame:
    """Encode the documents and pack all their tokens into sequences of ``length`` ids, one row per sequence.

    Documents are hash-partitioned into shards of about ``shard_bytes`` of text, which mixes the
    sources and makes the result independent of the input partitioning. Each shard is packed
    independently, and its rows, ordered by ``sequence``, form its matrices:

    - ``input_ids``, ``position_ids``: ``length`` values of ``vocabulary.id_type`` each. Positions
      restart at 0 for every segment. Entries after ``n_tokens`` are padding: end tokens at position 0.
    - ``cu_seqlens``: cumulative segment lengths starting at 0, as expected by variable-length attention.
    - ``doc_ids``, ``doc_offsets``: each segment's source document and its token offset in that document.

    The end token is appended to every document, so null or empty text yields only that token. A
    document longer than ``length`` is split into full sequences and a remainder, dropping no tokens.
    Duplicate rows are preserved. Ties between equal-length segments are broken by ascending ``doc_id``.
    """
    if not 0 < length <= np.iinfo(vocabulary.id_type).max + 1:
        raise ValueError(
            f"Positions of a sequence of {length} tokens don't fit {vocabulary.id_type}."
        )
    text_bytes = docs.select(
        F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)
    ).first()[0]
    num_shards = math.ceil((text_bytes or 1) / shard_bytes)
    # A skewed shard (e.g. from many duplicates of one row) is packed in multiple batches.
    pack_shard = partial(
        _pack_shard,
        vocabulary=vocabulary,
        length=length,
        max_bytes=shard_bytes * 3 // 2,
    )
    return (
        select_texts(
            docs,
            pmod(xxhash64("doc_id", "text"), lit(num_shards))
            .cast("int")
            .alias("shard"),
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_shard, SEQUENCE_SCHEMA)
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory, one file per shard, and read them back."""
    options = LONG_VALUE_OPTIONS | {"parquet.enable.dictionary": "false"}
    with_shuffle_cleanup(sequences).write.options(**options).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def unpack_segments(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Explode packed sequences into one row per segment, with ``doc_id``, ``doc_offset`` and binary ``ids``."""
    bytes_per_id = vocabulary.id_type.itemsize
    start, end = (
        get("cu_seqlens", col("place") + step) * bytes_per_id for step in (0, 1)
    )
    return sequences.select("*", posexplode("doc_ids").alias("place", "doc_id")).select(
        "doc_id",
        get("doc_offsets", "place").alias("doc_offset"),
        col("input_ids").substr(start + 1, end - start).alias("ids"),
    )


class _FreeSpaceTree:
    """A range-maximum segment tree that indexes open sequences by their free space."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, seq_id: int, free_space: int) -> None:
        self._with_room[free_space].append(seq_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fitting sequence for ``size`` tokens. Return its id and free space, or None if none fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        free_space = node - self._leaves
        seq_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set_leaf(free_space, 0)
        return seq_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack segments of 1 to ``length`` tokens and return each segment's sequence id and start offset."""
    seq_ids, starts = np.empty((2, len(sizes)), np.int64)
    tree, num_sequences = _FreeSpaceTree(length), 0
    order = np.argsort(-sizes, kind="stable")
    for segment_index, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        seq_id, free_space = tree.take_tightest(size) or (num_sequences, length)
        num_sequences = max(num_sequences, seq_id + 1)
        seq_ids[segment_index], starts[segment_index] = seq_id, length - free_space
        if free_space > size:
            tree.add(seq_id, free_space - size)
    return seq_ids, starts


def _pack_shard(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    length: int,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    next_seq_id = 0
    for batch in rechunk_batches(batches, max_bytes):
        packed_cols = _pack_ids(
            batch["doc_id"],
            encode_texts(batch["text"], vocabulary),
            vocabulary.end_id,
            length,
        )
        count = len(packed_cols["n_tokens"])
        key_cols = {
            "shard": pa.repeat(batch["shard"][0], count),
            "sequence": np.arange(next_seq_id, next_seq_id + count),
        }
        next_seq_id += count
        yield from pa.table(key_cols | packed_cols).to_batches(_SEQUENCES_PER_BATCH)


def _pack_ids(doc_ids: pa.Array, ids: RaggedArray, end_id: int, length: int) -> dict:
    lengths_with_eos = ids.lengths + 1
    segment_counts = -(-lengths_with_eos // length)
    doc_indices = np.repeat(np.arange(len(ids)), segment_counts)
    doc_offsets = concat_ranges(np.zeros(len(ids), np.int64), segment_counts) * length
    sizes = np.minimum(lengths_with_eos[doc_indices] - doc_offsets, length)
    seq_ids, starts = best_fit_decreasing(sizes, length)

    # Prefill with the end token so it doesn't need to be appended to each document.
    input_ids = np.full((seq_ids.max() + 1, length), end_id, ids.values.dtype)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(length).astype(input_ids.dtype)
    for doc_index, offset, size, seq_id, start in np.column_stack(
        [doc_indices, doc_offsets, sizes, seq_ids, starts]
    ).tolist():
        segment = ids[doc_index][offset : offset + size]
        input_ids[seq_id, start : start + len(segment)] = segment
        position_ids[seq_id, start : start + size] = position_range[:size]

    order = np.lexsort((starts, seq_ids))
    seq_offsets = lengths_to_offsets(np.bincount(seq_ids))
    ends = (starts + sizes)[order]
    return {
        "n_tokens": ends[seq_offsets[1:] - 1].astype(np.int32),
        "input_ids": matrix_to_binary(input_ids),
        "position_ids": matrix_to_binary(position_ids),
        "cu_seqlens": RaggedArray.of_lengths(
            np.insert(ends, seq_offsets[:-1], 0), np.diff(seq_offsets) + 1
        ).to_lists(np.int32),
        "doc_ids": pa.ListArray.from_arrays(
            seq_offsets.astype(np.int32), doc_ids.take(doc_indices[order])
        ),
        "doc_offsets": RaggedArray(doc_offsets[order], seq_offsets).to_lists(np.int64),
    }
