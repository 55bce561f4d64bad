"""Executor-side conversions between Arrow columns and numpy matrices."""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(lists: ArrowColumn, dtype: type | None = np.float64) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per non-null list."""
    values = np.asarray(pc.list_flatten(lists), dtype)
    num_rows = len(lists) - lists.null_count
    return values.reshape(num_rows, len(values) // max(num_rows, 1))


def to_lists(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if null_mask is None else pa.array(null_mask)
    )


def pack_matrix(matrix: np.ndarray, null_mask: np.ndarray) -> pa.BinaryArray:
    """Pack matrix rows into a binary column, avoiding Spark's per-element conversion of list columns."""
    offsets = np.cumulative_sum(
        ~null_mask * (matrix.shape[1] * matrix.itemsize),
        dtype=np.int32,
        include_initial=True,
    )
    buffers = (
        np.packbits(~null_mask, bitorder="little"),
        offsets,
        matrix[~null_mask].ravel(),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), list(map(pa.py_buffer, buffers))
    )


def unpack_matrix(column: pa.ChunkedArray, dtype: type, num_cols: int) -> np.ndarray:
    """Rebuild a matrix from the non-null rows of a column produced by ``pack_matrix``."""
    rows = (
        column.drop_null()
        .cast(pa.binary(num_cols * np.dtype(dtype).itemsize))
        .combine_chunks()
    )
    values = np.frombuffer(
        rows.buffers()[1] or b"", dtype, (rows.offset + len(rows)) * num_cols
    )
    return values.reshape(-1, num_cols)[rows.offset :]


def split_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group record batches into (key, batches) pairs. Rows must already be sorted by ``key_column``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts, lengths = np.unique(
                np.asarray(batch[key_column]), return_index=True, return_counts=True
            )
            yield from map(batch.slice, starts, lengths)

    return groupby(split_by_key(), lambda batch: batch[key_column][0].as_py())


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def cartesian_indices(
    left_lengths: np.ndarray, right_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, flattened left, flattened right) indices for the per-row Cartesian product of two list columns."""
    pair_counts = left_lengths.astype(np.int64) * right_lengths
    row_indices = np.repeat(np.arange(len(pair_counts)), pair_counts)
    pair_starts, left_starts, right_starts = (
        np.cumsum(n) - n for n in (pair_counts, left_lengths, right_lengths)
    )
    left_pos, right_pos = np.divmod(
        np.arange(len(row_indices)) - pair_starts[row_indices],
        right_lengths[row_indices],
    )
    return (
        row_indices,
        left_starts[row_indices] + left_pos,
        right_starts[row_indices] + right_pos,
    )


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
