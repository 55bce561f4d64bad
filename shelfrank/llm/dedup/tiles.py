"""Pairwise comparison within a *tile*: a bounded group of documents from one bucket, processed by one task.

Pairs are only materialised here, as array indices. Each tile outputs at most two rows per document.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.dedup.sketches import (
    SimilarityConfig,
    build_shingle_sets,
    compute_hamming_distances,
)
from shelfrank.llm.text.ragged import (
    SMALL_CHUNK_BYTES,
    RaggedArray,
    binary_to_matrix,
    lengths_to_offsets,
)

TILE_KEY = ("bucket", "part")

# Number of sketch pairs and of partner shingles, respectively, to compare per batch.
_PAIRS_AT_ONCE = 2**16
_SHINGLE_BATCH_SIZE = 2**20

_Kernel = Callable[[pa.RecordBatch, np.ndarray, SimilarityConfig], pa.RecordBatch]


def propose_candidate_pairs(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return two candidate matches per document from those in its tile that pass the odd-sketch filter.

    ``choice`` 0 is the most similar candidate and 1 is the one with the smallest id. Lower ranks are better.
    """
    schema = "doc_id bigint, text_key bigint, choice bigint, rank bigint, other_id bigint, other_key bigint"
    return _apply_by_tile(
        members, ["doc_id", "text_key"], _propose_kernel, likeness, schema
    )


def screen_candidates(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the documents that belong to an unresolved pair passing the odd-sketch filter.

    A pair is unresolved if its first document has ``is_row`` set, its second has ``is_column`` set, their
    components differ, and this is the first band they share. ``place`` is a document's index among those
    returned for its tile. The first document of a pair lists the index of the second in ``partners``.
    """
    schema = "bucket bigint, part bigint, doc_id bigint, text_key bigint, component bigint, place int, partners array<int>"
    return _apply_by_tile(
        members, ["doc_id", "text_key"], _screen_kernel, likeness, schema
    )


def verify_candidates(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return edges between components, verified on the full shingle sets of each ``text`` and its ``partners``.

    Pairs already connected by earlier edges in the tile are skipped, so each tile's edges form a forest.
    """
    return _apply_by_tile(
        candidates,
        ["place"],
        _verify_kernel,
        likeness,
        "component bigint, other bigint",
    )


def _apply_by_tile(
    rows: DataFrame,
    sort_columns: list[str],
    kernel: _Kernel,
    likeness: SimilarityConfig,
    schema: str,
) -> DataFrame:
    partitioned = rows.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, *sort_columns
    )
    return partitioned.mapInArrow(
        partial(_map_complete_tiles, kernel=kernel, likeness=likeness), schema
    )


def _map_complete_tiles(
    batches: Iterator[pa.RecordBatch], kernel: _Kernel, likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Call the kernel on batches of complete tiles, passing the row offsets of the tile boundaries."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        buckets, parts = (rows[column].to_numpy() for column in TILE_KEY)
        tile_starts = np.flatnonzero(
            np.append(True, (buckets[1:] != buckets[:-1]) | (parts[1:] != parts[:-1]))
        )
        buffered = [rows.slice(tile_starts[-1])]
        if len(tile_starts) > 1:
            yield kernel(rows.slice(0, tile_starts[-1]), tile_starts, likeness)
    for rows in buffered:
        yield kernel(rows, np.array([0, len(rows)]), likeness)


class _SketchFilter:
    """Finds candidate near-duplicates in a batch using shingle set sizes and odd sketches."""

    def __init__(self, rows: pa.RecordBatch, likeness: SimilarityConfig):
        self._sketches = binary_to_matrix(rows["sketch"], np.uint64)
        self._sizes = rows["n_shingles"].to_numpy()
        self._percent = likeness.percent
        self._max_distance = likeness.max_distance

    def compare(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of row indices with their Hamming distance to each column and a mask of passing pairs."""
        other_sketches = self._sketches[columns]
        other_sizes = self._sizes[columns]
        chunk_size = _PAIRS_AT_ONCE // (len(columns) + 1) + 1
        for start in range(0, len(rows), chunk_size):
            chunk = rows[start : start + chunk_size]
            distances = compute_hamming_distances(self._sketches[chunk], other_sketches)
            sizes = self._sizes[chunk, None]
            size_mask = (100 * sizes >= self._percent * other_sizes) & (
                100 * other_sizes >= self._percent * sizes
            )
            yield chunk, distances, size_mask & (distances <= self._max_distance) & (
                chunk[:, None] != columns
            )


def _propose_kernel(
    rows: pa.RecordBatch, bounds: np.ndarray, likeness: SimilarityConfig
) -> pa.RecordBatch:
    sketch_filter = _SketchFilter(rows, likeness)
    partners = np.full((2, len(rows)), -1)
    min_distances = np.zeros(len(rows), np.int64)
    for start, end in pairwise(bounds.tolist()):
        members = np.arange(start, end)
        for chunk, distances, passes in sketch_filter.compare(members, members):
            distances[~passes] = likeness.sketch_bits
            partners[:, chunk] = np.where(
                passes.any(1),
                [start + distances.argmin(1), start + passes.argmax(1)],
                -1,
            )
            min_distances[chunk] = distances.min(1)
    choices, source_rows = np.nonzero(partners >= 0)
    keys = rows.select(["doc_id", "text_key"])
    partner_keys = keys.take(partners[choices, source_rows])
    ranks = np.where(
        choices == 0, min_distances[source_rows], partner_keys["doc_id"].to_numpy()
    )
    names = ["doc_id", "text_key", "choice", "rank", "other_id", "other_key"]
    return pa.record_batch(
        [*keys.take(source_rows).columns, choices, ranks, *partner_keys.columns], names
    )


def _screen_kernel(
    rows: pa.RecordBatch, bounds: np.ndarray, likeness: SimilarityConfig
) -> pa.RecordBatch:
    sketch_filter = _SketchFilter(rows, likeness)
    bands = rows["bands"].flatten().to_numpy().reshape(len(rows), -1)
    columns = ("bucket", "component", "is_row", "is_column", "in_main")
    buckets, components, is_row, is_column, in_main = (
        rows[name].to_numpy(zero_copy_only=False) for name in columns
    )
    pairs = [np.empty((2, 0), np.int32)]
    for start, end in pairwise(bounds.tolist()):
        earlier_bands = bands[:, : (bands[start] == buckets[start]).argmax()]
        others = start + np.flatnonzero(is_column[start:end])
        for chunk, _, passes in sketch_filter.compare(
            start + np.flatnonzero(is_row[start:end]), others
        ):
            # Pairs with both documents outside the main component appear in both orders, so keep only one.
            left, right = np.nonzero(
                passes
                & (in_main[others] | (components[chunk, None] < components[others]))
            )
            left, right = chunk[left], others[right]
            is_new = (earlier_bands[left] != earlier_bands[right]).all(1)
            pairs.append(np.array([left[is_new], right[is_new]], np.int32))
    left, right = np.concatenate(pairs, axis=1)
    is_candidate = np.zeros(len(rows), bool)
    is_candidate[left] = is_candidate[right] = True
    candidate_offsets = lengths_to_offsets(is_candidate)
    positions = candidate_offsets[:-1] - np.repeat(
        candidate_offsets[bounds[:-1]], np.diff(bounds)
    )
    partners = RaggedArray.of_lengths(
        positions[right], np.bincount(left, minlength=len(rows))
    ).to_lists(np.int32)
    result = rows.select([*TILE_KEY, "doc_id", "text_key", "component"]).append_column(
        "place", pa.array(positions, pa.int32())
    )
    return result.append_column("partners", partners).filter(is_candidate)


def _verify_kernel(
    rows: pa.RecordBatch, bounds: np.ndarray, likeness: SimilarityConfig
) -> pa.RecordBatch:
    texts = RaggedArray.of_bytes(rows["text"])
    shingle_sets = [
        shingles
        for part in texts.parts(SMALL_CHUNK_BYTES)
        for shingles in build_shingle_sets(part, likeness.shingle_words)
    ]
    partners = RaggedArray.of_lengths(
        rows["partners"].flatten().to_numpy(), rows["partners"].value_lengths()
    )
    components = rows["component"].to_numpy()
    edges = []
    for start, end in pairwise(bounds.tolist()):
        labels = components[start:end].copy()
        for position in np.flatnonzero(
            np.diff(partners.offsets[start : end + 1])
        ).tolist():
            doc_shingles = shingle_sets[start + position]
            pending = partners[start + position]
            while len(pending := pending[labels[pending] != labels[position]]):
                chunk, pending = np.split(
                    pending, [_SHINGLE_BATCH_SIZE // len(doc_shingles) + 1]
                )
                is_match = _meets_jaccard_threshold(
                    doc_shingles,
                    [shingle_sets[start + other] for other in chunk],
                    likeness.percent,
                )
                for label in set(labels[chunk[is_match]].tolist()):
                    edges.append((labels[position], label))
                    labels[labels == label] = labels[position]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["component", "other"]
    )


def _meets_jaccard_threshold(
    shingles: np.ndarray, candidate_sets: list[np.ndarray], percent: int
) -> np.ndarray:
    candidates = RaggedArray.of_lengths(
        np.concatenate(candidate_sets), list(map(len, candidate_sets))
    )
    intersection_sizes = candidates.sums(
        shingles.take(shingles.searchsorted(candidates.values), mode="clip")
        == candidates.values
    )
    return 100 * intersection_sizes >= percent * (
        len(shingles) + candidates.lengths - intersection_sizes
    )
