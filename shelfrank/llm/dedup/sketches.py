"""Build shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two
documents cancel out in the XOR of their sketches, so a small sketch estimates high similarities accurately.
"""

import math
from dataclasses import dataclass

import numpy as np

from shelfrank.llm.text.ragged import RaggedArray
from shelfrank.llm.text.words import (
    Spans,
    is_word_byte,
    lower_ascii,
    mix64,
    window_hashes,
)

# Screening rejects a pair if its sketch distance is over this many standard deviations above the mean at the threshold.
_SCREEN_DEVIATIONS = 5.5
_MINHASH_BATCH_SIZE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their shingle sets is at least ``percent``.

    LSH bands are sized so that the probability of a pair exactly at the threshold sharing no band
    is at most ``miss_rate``. The false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6

    @property
    def banding(self) -> tuple[int, int]:
        """The band count and rows per band of the most selective LSH layout that satisfies ``miss_rate``."""
        for rows_per_band in range(self.samples, 0, -1):
            band_miss_rate = 1 - (self.percent / 100) ** rows_per_band
            for n_bands in range(1, self.samples // rows_per_band + 1):
                if band_miss_rate**n_bands <= self.miss_rate:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.samples} samples are too few for a similarity of {self.percent}%."
        )

    @property
    def max_distance(self) -> float:
        """A probabilistic upper bound on the sketch Hamming distance of a pair at the similarity threshold."""
        jaccard_distance = 1 - self.percent / 100
        expected_flips = 2 * self.samples * jaccard_distance
        damping = math.exp(-2 * expected_flips / self.sketch_bits)
        sampling_variance = (
            4 * self.samples * jaccard_distance * (1 - jaccard_distance) * damping**2
        )
        collision_variance = (
            self.sketch_bits / 4 * (1 - damping**2) - expected_flips * damping**2
        )
        return self.sketch_bits / 2 * (1 - damping) + _SCREEN_DEVIATIONS * math.sqrt(
            sampling_variance + collision_variance
        )


def build_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """
    words = Spans.runs(texts, is_word_byte(texts.values)).hashes(
        lower_ascii(texts.values)
    )
    # Zero-pad each text so that a short text's first window does not extend into the next text.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    windows = RaggedArray(
        window_hashes(padded, width),
        words.offsets + (width - 1) * np.arange(len(words) + 1),
    )
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingles = RaggedArray.of_lengths(
        np.concatenate([np.sort(row[:n]) for row, n in zip(windows, counts)]), counts
    )
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return RaggedArray.of_lengths(
        shingles.values[is_first[:-1]], shingles.sums(is_first[:-1])
    )


def compute_fingerprints(shingle_sets: RaggedArray) -> list[np.ndarray]:
    """Compute a 128-bit fingerprint identifying each set, as two 64-bit halves."""
    return [
        shingle_sets.sums(values, np.uint64).view(np.int64)
        for values in (shingle_sets.values, mix64(shingle_sets.values))
    ]


def minhash(shingle_sets: RaggedArray, n_samples: int) -> np.ndarray:
    """Compute MinHash signatures: each set's minimum under each of ``n_samples`` permutations of 32-bit integers."""
    multipliers = mix64(np.arange(1, n_samples + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)
    elements = shingle_sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(shingle_sets.lengths)
    signatures = np.zeros((n_samples, len(shingle_sets)), np.uint64)
    for start in range(0, n_samples, _MINHASH_BATCH_SIZE):
        batch = slice(start, start + _MINHASH_BATCH_SIZE)
        signatures[batch, non_empty] = np.minimum.reduceat(
            multipliers[batch] * elements, shingle_sets.offsets[non_empty], axis=1
        )
    return signatures.T


def compute_band_keys(signatures: np.ndarray, likeness: SimilarityConfig) -> np.ndarray:
    n_bands, rows_per_band = likeness.banding
    return (
        _hash_with_index(signatures)[:, : n_bands * rows_per_band]
        .reshape(-1, n_bands, rows_per_band)
        .sum(2)
        .view(np.int64)
    )


def build_odd_sketches(signatures: np.ndarray, n_bits: int) -> np.ndarray:
    """Hash each MinHash signature into a parity bitmap, packed as bytes."""
    positions = (_hash_with_index(signatures) % np.uint64(n_bits)).astype(
        np.int64
    ) + n_bits * np.arange(len(signatures))[:, None]
    return np.packbits(
        np.bincount(positions.ravel(), minlength=n_bits * len(signatures)).reshape(
            -1, n_bits
        )
        & 1,
        axis=1,
    )


def compute_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between two arrays of sketches stored as 64-bit words."""
    return np.bitwise_count(left.T[:, :, None] ^ right.T[:, None, :], order="C").sum(
        0, dtype=np.int16
    )


def _hash_with_index(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash sample together with its index in the signature."""
    return mix64(
        np.ascontiguousarray(signatures)
        | np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32)
    )
