"""Ragged arrays backed by a flat buffer, and helpers for limiting batch size."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Small enough for the text and its derived arrays to fit in the CPU cache.
SMALL_CHUNK_BYTES = 2**19
# Large enough that words repeat often, so processing each distinct word once pays off.
LARGE_CHUNK_BYTES = 2**24

_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Create a view over the bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the per-row sums of ``weights``, which must be aligned with ``values``."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, row_indices: np.ndarray) -> Self:
        return self.of_bytes(self.to_bytes().take(row_indices), self.values.dtype)

    def spell(self, row_indices: Self) -> Self:
        """For each sequence in ``row_indices``, gather the referenced rows and concatenate them into one row."""
        chunks = [
            self.take(chunk.values)._joined(chunk.offsets)
            for chunk in row_indices.parts(SMALL_CHUNK_BYTES)
        ]
        values = np.concatenate([self.values[:0], *(chunk.values for chunk in chunks)])
        return self.of_lengths(
            values,
            np.concatenate([self.offsets[:0], *(chunk.lengths for chunk in chunks)]),
        )

    def parts(self, max_values: int) -> Iterator[Self]:
        """Yield chunks of about ``max_values`` values each, without splitting rows."""
        for start_row, end_row in split_row_ranges(self.offsets, max_values):
            start = self.offsets[start_row]
            end = self.offsets[end_row]
            yield type(self)(
                self.values[start:end], self.offsets[start_row : end_row + 1] - start
            )

    def to_bytes(self) -> pa.LargeBinaryArray:
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_binary(self) -> pa.BinaryArray:
        """Convert the rows to an Arrow array matching Spark's ``binary`` type."""
        return self.to_bytes().cast(pa.binary())

    def to_lists(self, dtype: DTypeLike) -> pa.ListArray:
        """Convert the rows to an Arrow array matching Spark's ``array`` type."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(dtype, copy=False)
        )

    def _joined(self, row_boundaries: np.ndarray) -> Self:
        return type(self)(self.values, self.offsets[row_boundaries])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(np.asarray(lengths), dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges of at most ``max_values`` values. An oversized row gets its own range."""
    start_row = 0
    while start_row < len(offsets) - 1:
        end_row = max(
            start_row + 1,
            int(np.searchsorted(offsets, offsets[start_row] + max_values, "right")) - 1,
        )
        yield start_row, end_row
        start_row = end_row


def matrix_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each matrix row as one binary value."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def binary_to_matrix(column: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Convert a non-empty binary column of equal-length values to a matrix with one row per value."""
    return RaggedArray.of_bytes(column, dtype).values.reshape(len(column), -1)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches by the size of ``column``, ending each at the row that reaches or exceeds ``max_bytes``."""
    buffer, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _BYTES_PER_ROW
        )
        start_row = 0
        while start_row < len(batch):
            end_row = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start_row] + remaining_bytes)),
            )
            buffer.append(batch.slice(start_row, end_row - start_row))
            remaining_bytes -= offsets[end_row] - offsets[start_row]
            start_row = end_row
            if remaining_bytes <= 0:
                yield _flush_buffer(buffer)
                remaining_bytes = max_bytes
    if buffer:
        yield _flush_buffer(buffer)
    # Workers are reused, so Arrow would otherwise hold this task's memory while the next allocates through NumPy.
    pa.default_memory_pool().release_unused()


def _flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
    buffer.clear()
    return batch
