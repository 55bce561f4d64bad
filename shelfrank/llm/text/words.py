"""Word splitting, and hashing of words and n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from shelfrank.llm.text.ragged import RaggedArray, concat_ranges

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Maximum span length in bytes for vectorised hashing. Longer spans are hashed individually.
_SHORT_SPAN = 48


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def runs(
        cls, texts: RaggedArray, mask: np.ndarray, breaks: np.ndarray | None = None
    ) -> Self:
        """Find maximal runs of bytes where ``mask`` is true. Text boundaries and ``breaks`` start a new run."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[texts.offsets] = False
        if breaks is not None:
            continues[:-1] &= ~breaks
        starts = np.flatnonzero(mask & ~continues[:-1])
        return cls(
            starts,
            np.flatnonzero(mask & ~continues[1:]) + 1,
            np.searchsorted(starts, texts.offsets),
        )

    @classmethod
    def whole(cls, texts: RaggedArray) -> Self:
        """Create one span covering each text."""
        return cls(texts.offsets[:-1], texts.offsets[1:], np.arange(len(texts) + 1))

    def hashes(self, data: np.ndarray) -> RaggedArray:
        """Compute a 64-bit hash of each span's bytes that is stable across batches and processes."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_bytes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix64(first_bytes + lengths.astype(np.uint64) * _GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining = lengths[pending] - offset
            next_bytes = uint64_view[
                self.starts[pending] + offset
            ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending] = mix64(hashes[pending] + next_bytes)
            pending = pending[remaining > 8]
        bounds = zip(
            self.starts[pending].tolist(), self.ends[pending].tolist(), strict=True
        )
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds),
            np.uint64,
        )
        return RaggedArray(hashes, self.offsets)


@dataclass(frozen=True)
class Terms:
    """Dictionary-encoded terms for a batch of texts. ``occurrences`` holds each text's indices into ``distinct``."""

    distinct: pa.LargeBinaryArray
    occurrences: RaggedArray

    @classmethod
    def of(cls, terms: RaggedArray, offsets: np.ndarray) -> Self:
        encoded = terms.to_bytes().dictionary_encode()
        return cls(encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace, which is the only word delimiter."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) * np.uint8(
        0x20
    )


def lowered_words(texts: RaggedArray) -> Terms:
    """Split each text into words, lowercasing ASCII letters only."""
    mask = is_word_byte(texts.values)
    words = Spans.runs(texts, mask)
    return Terms.of(
        RaggedArray.of_lengths(
            lower_ascii(texts.values[mask]), words.ends - words.starts
        ),
        words.offsets,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def window_starts(words: RaggedArray, window_size: int) -> RaggedArray:
    """For each row, return the start indices in ``words.values`` of the sliding windows that fit within it."""
    window_counts = np.maximum(words.lengths - window_size + 1, 0)
    return RaggedArray.of_lengths(
        concat_ranges(words.offsets[:-1], window_counts), window_counts
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` word hashes, ignoring row boundaries."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
