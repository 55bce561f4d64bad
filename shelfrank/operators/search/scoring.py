"""Score a block of queries against a block of items within one task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.defaults import TIE_DECIMALS
from shelfrank.functions.matrices import to_matrix, unit_rows

# Pairs scored per chunk: when every pair may match, and when only a few per query can.
_PAIRS_AT_ONCE = 2**19
_SCREENED_AT_ONCE = 2**23

# Number of pairs whose scores fit in the CPU cache, and number of individual pairs whose vectors do.
_CACHED_PAIRS = 2**17
_SINGLE_PAIRS_AT_ONCE = 2**9

# With fewer rows than this, matrix multiplication time is dominated by reading the other operand.
_QUERIES_AT_ONCE = 2**8

# A tick is one unit in the last decimal place of a rounded score.
_TICKS_PER_UNIT = 10**TIE_DECIMALS
TICK = 1 / _TICKS_PER_UNIT

_NO_PAIRS = np.empty((2, 0), np.int64)


class MatchCriterion(NamedTuple):
    """Conditions for an item to match a query.

    Attributes:
        cosine: If true, score by rounded cosine similarity and exclude self-matches; otherwise use the dot product.
        above: The score that a match must exceed.
        limit: Number of top matches to keep, with ties broken by ascending id. Optional only for cosine similarity.
        round_ties: Whether dot products count as tied when they are equal after rounding.
    """

    cosine: bool
    above: float
    limit: int | None = None
    round_ties: bool = True


class Vectors(NamedTuple):
    """Ids in ascending order, and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> "Vectors":
        table = table.sort_by("id")
        return cls(table["id"].to_numpy(), to_matrix(table["features"]))

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, or -1 if it is missing."""
        return pc.index_in(ids, pa.array(self.ids)).fill_null(-1).to_numpy()

    def take(self, rows: np.ndarray) -> "Vectors":
        rows = np.sort(rows)
        return Vectors(self.ids[rows], self.matrix[rows])

    def unit(self) -> "Vectors":
        return Vectors(self.ids, unit_rows(self.matrix))


class Matches(NamedTuple):
    """Query and item row indices with their scores, ordered by query and descending score."""

    query: np.ndarray
    item: np.ndarray
    score: np.ndarray


def find_matches(
    queries: Vectors,
    items: Vectors,
    criterion: MatchCriterion,
    excluded: np.ndarray = _NO_PAIRS,
) -> Iterator[Matches]:
    """Find matches for one chunk of queries at a time. ``excluded`` is [query ids, item ids]."""
    if criterion.cosine:
        queries, items = queries.unit(), items.unit()
        excluded = np.hstack([excluded, [queries.ids, queries.ids]])
    search = _find_all_similar if criterion.limit is None else _find_top_k_matches
    return search(queries, items, criterion, excluded)


def find_nearest_bidirectional(
    queries: Vectors,
    items: Vectors,
    criterion: MatchCriterion,
    lower_bounds: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (id, neighbour id, cosine) for each query's top items and, reusing the scores, each item's top queries.

    ``lower_bounds`` holds two arrays: the minimum cosine for each query's matches, and for each item's.
    """
    queries, items = queries.unit(), items.unit()
    for query, item in _find_candidate_pairs(
        queries, items, criterion, np.array([queries.ids] * 2), lower_bounds
    ):
        ids = (queries.ids[query], items.ids[item])
        score = round_scores(dot_products(queries, items, query, item))
        for (source_ids, neighbour_ids), min_score in (
            (ids, lower_bounds[0][query]),
            (ids[::-1], lower_bounds[1][item]),
        ):
            order = np.flatnonzero((score >= min_score) & (score > criterion.above))
            order = order[
                np.lexsort([neighbour_ids[order], -score[order], source_ids[order]])
            ]
            order = order[
                np.arange(len(order))
                - np.searchsorted(source_ids[order], source_ids[order])
                < criterion.limit
            ]
            yield source_ids[order], neighbour_ids[order], score[order]


def count_similar(
    queries: Vectors, items: Vectors, thresholds: Sequence[float]
) -> np.ndarray:
    """Count the pairs above each of the ascending thresholds, with one row per query followed by one per item.

    Cosine similarity is symmetric, so only pairs where the query has the smaller id are scored, and each counts
    for both sides. Scores are computed in float32, and only those close to a threshold are recomputed.
    """
    queries, items, error = (
        queries.unit(),
        items.unit(),
        float32_error_bound(items) + TICK,
    )
    bucket_count = len(thresholds) + 1
    safe_thresholds = np.array([-np.inf, *thresholds], np.float32) + error
    query_histograms, item_histograms = (
        np.zeros(len(side.ids) * bucket_count, np.int64) for side in (queries, items)
    )
    for query, item, cosines in _find_upper_triangle_pairs(
        queries, items, thresholds[0] - error
    ):
        bucket = sum(
            (cosines >= threshold - error for threshold in thresholds), np.int16(0)
        ).astype(np.intp)
        if len(borderline := np.flatnonzero(cosines <= safe_thresholds[bucket])):
            bucket[borderline] = np.searchsorted(
                thresholds,
                round_scores(
                    dot_products(queries, items, query[borderline], item[borderline])
                ),
            )
        np.add.at(query_histograms, query * bucket_count + bucket, 1)
        np.add.at(item_histograms, item * bucket_count + bucket, 1)
    histograms = np.concatenate([query_histograms, item_histograms]).reshape(
        -1, bucket_count
    )
    return histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)[:, :-1]


def pair_cosines(vectors: Vectors, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the rounded cosine similarity of each pair of rows, identical to its score in search results."""
    vectors = vectors.unit()
    return round_scores(dot_products(vectors, vectors, left, right))


def score_lower_bounds(
    queries: Vectors,
    sample_items: Vectors,
    criterion: MatchCriterion,
    excluded: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on the dot products of each query's matches, using only a sample of the items."""
    chunks = _score_chunks(queries, sample_items, excluded, _PAIRS_AT_ONCE)
    kth_best = np.concatenate(
        [kth_best_lower_bound(scores, criterion.limit) for _, scores in chunks]
    )
    return np.maximum(kth_best, criterion.above) - 2 * TICK


def products_into(
    buffer: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Write ``left @ right.T`` to the start of a flat buffer and return it as a matrix view."""
    return np.matmul(
        left,
        right.T,
        out=buffer[: len(left) * len(right)].reshape(len(left), len(right)),
    )


def float32_error_bound(vectors: Vectors) -> float:
    """Return twice the worst-case float32 dot product error for vectors of this dimension with norm at most 1."""
    return (vectors.matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)


def _find_top_k_matches(
    queries: Vectors, items: Vectors, criterion: MatchCriterion, excluded: np.ndarray
) -> Iterator[Matches]:
    for query, item in _find_candidate_pairs(queries, items, criterion, excluded):
        score = dot_products(queries, items, query, item)
        ranking_score = round_scores(score) if criterion.round_ties else score
        score = ranking_score if criterion.cosine else score
        order = np.lexsort([-ranking_score, query])
        order = order[score[order] > criterion.above]
        ranks = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[ranks < criterion.limit]
        yield Matches(query[order], item[order], score[order])


def _find_candidate_pairs(
    queries: Vectors,
    items: Vectors,
    criterion: MatchCriterion,
    excluded: np.ndarray,
    bidirectional_bounds: Sequence[np.ndarray] = (),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs that may be in a query's top k, scoring in float32 because it is twice as fast.

    The vectors are scaled so that no score exceeds 1, which bounds the rounding error of every score.
    With ``bidirectional_bounds``, which requires unit vectors, also yield the pairs that may be in an item's top k.
    """
    max_item_norm = np.linalg.norm(items.matrix, axis=1).max() or 1.0
    scale = np.maximum(
        np.linalg.norm(queries.matrix, axis=1) * max_item_norm, np.finfo(float).tiny
    )
    tolerance = float32_error_bound(items) + 2 * TICK / scale
    queries = queries._replace(matrix=unit_rows(queries.matrix).astype(np.float32))
    items = items._replace(matrix=(items.matrix / max_item_norm).astype(np.float32))
    for rows, scores in _score_chunks(queries, items, excluded, _SCREENED_AT_ONCE):
        thresholds = (
            np.maximum(
                kth_best_lower_bound(scores, criterion.limit),
                criterion.above / scale[rows],
            )
            - tolerance[rows]
        )
        if bidirectional_bounds:
            thresholds = np.maximum(
                thresholds, bidirectional_bounds[0][rows] - tolerance[rows]
            )
        is_candidate = scores >= thresholds.clip(-2, 2).astype(np.float32)[:, None]
        if bidirectional_bounds:
            thresholds = np.maximum(
                kth_best_lower_bound(scores.T, criterion.limit),
                bidirectional_bounds[1].clip(criterion.above),
            )
            is_candidate |= scores >= (thresholds - tolerance.max()).astype(np.float32)
        query, item = where(is_candidate)
        yield query + rows.start, item


def _find_all_similar(
    queries: Vectors, items: Vectors, criterion: MatchCriterion, excluded: np.ndarray
) -> Iterator[Matches]:
    """Yield all matches above the cosine threshold.

    Cosines are bounded, so query, score and item can be packed into one integer key for faster sorting.
    """
    score_bits = (2 * _TICKS_PER_UNIT).bit_length()
    item_bits = len(items.ids).bit_length()
    for query, item, ticks in _rounded_cosines(
        queries, items, criterion.above, excluded
    ):
        query_start = query.min(initial=len(queries.ids))
        keys = (
            (query - query_start) << score_bits
            | _TICKS_PER_UNIT - ticks.astype(np.int64)
        ) << item_bits | item
        keys.sort()
        ticks = _TICKS_PER_UNIT - (keys >> item_bits & 2**score_bits - 1)
        yield Matches(
            (keys >> score_bits + item_bits) + query_start,
            keys & 2**item_bits - 1,
            ticks / _TICKS_PER_UNIT,
        )


def _rounded_cosines(
    queries: Vectors, items: Vectors, above: float, excluded: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query, item, cosine in ticks) for pairs of unit vectors whose rounded cosine exceeds ``above``.

    The low-order bits of a matrix product depend on its shape. Scores close to halfway between two ticks
    are therefore recomputed individually, so that a pair rounds the same way in both directions.
    """
    for query, item, scores in _find_pairs_with_min_score(
        queries, items, above - TICK, excluded
    ):
        scaled = scores * _TICKS_PER_UNIT
        borderline = np.flatnonzero(np.abs(scaled - np.rint(scaled)) > 0.499)
        scaled[borderline] = (
            dot_products(queries, items, query[borderline], item[borderline])
            * _TICKS_PER_UNIT
        )
        ticks = np.floor(scaled + 0.5)
        is_above = ticks / _TICKS_PER_UNIT > above
        yield query[is_above], item[is_above], ticks[is_above]


def _find_pairs_with_min_score(
    queries: Vectors, items: Vectors, min_score: float, excluded: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield unordered (query, item, score) for all pairs scoring at least ``min_score``, per chunk of queries.

    Many queries are scored against a few items at a time, so the cost per pair is independent of catalogue size.
    A chunk that produces too many pairs is halved, and the next chunk is sized from this one's pair count.
    """
    excluded_indices = _excluded_indices(queries, items, excluded)
    buffer = np.empty(_CACHED_PAIRS)
    query_start, height = 0, _QUERIES_AT_ONCE
    while query_start < len(queries.ids):
        matches, count, width = [], 0, _CACHED_PAIRS // height
        excluded_rows, excluded_columns = excluded_indices[
            :,
            slice(
                *np.searchsorted(
                    excluded_indices[0], [query_start, query_start + height]
                )
            ),
        ]
        for item_start in range(0, len(items.ids), width):
            scores = products_into(
                buffer,
                queries.matrix[query_start : query_start + height],
                items.matrix[item_start : item_start + width],
            )
            in_chunk = (excluded_rows < query_start + height) & (
                excluded_columns // width == item_start // width
            )
            scores[
                excluded_rows[in_chunk] - query_start,
                excluded_columns[in_chunk] - item_start,
            ] = -np.inf
            flat_indices = np.flatnonzero(scores >= min_score)
            query = flat_indices // scores.shape[1]
            matches.append(
                (
                    query + query_start,
                    flat_indices - query * scores.shape[1] + item_start,
                    buffer[flat_indices],
                )
            )
            if (count := count + len(flat_indices)) > _PAIRS_AT_ONCE and height > 1:
                height //= 2
                matches = [
                    tuple(column[chunk[0] < query_start + height] for column in chunk)
                    for chunk in matches
                ]
                count = sum(len(chunk[0]) for chunk in matches)
        yield tuple(map(np.concatenate, zip(*matches)))
        query_start, height = query_start + height, min(
            _QUERIES_AT_ONCE, height * _PAIRS_AT_ONCE // (2 * count + 1) + 1
        )


def _find_upper_triangle_pairs(
    queries: Vectors, items: Vectors, min_score: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the pairs with query id < item id whose float32 score is at least ``min_score``."""
    left = queries.matrix.astype(np.float32)
    right = items.matrix.astype(np.float32)
    buffer = np.empty(_PAIRS_AT_ONCE, np.float32)
    width = _PAIRS_AT_ONCE // _QUERIES_AT_ONCE
    first_larger = np.searchsorted(items.ids, queries.ids, "right")
    for query_start in range(0, len(left), _QUERIES_AT_ONCE):
        rows = slice(query_start, query_start + _QUERIES_AT_ONCE)
        for item_start in range(first_larger[query_start], len(right), width):
            scores = products_into(
                buffer, left[rows], right[item_start : item_start + width]
            )
            is_match = scores >= min_score
            diagonal = is_match[:, : max(0, first_larger[rows][-1] - item_start)]
            diagonal &= (
                np.arange(diagonal.shape[1]) >= first_larger[rows, None] - item_start
            )
            query, item = where(is_match)
            yield query + query_start, item + item_start, buffer[
                query * scores.shape[1] + item
            ]


def _score_chunks(
    queries: Vectors, items: Vectors, excluded: np.ndarray, pairs_per_chunk: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the scores for each chunk of query rows, reusing one buffer. Excluded pairs score ``-inf``."""
    excluded_rows, excluded_columns = _excluded_indices(queries, items, excluded)
    height = max(1, min(len(queries.ids), pairs_per_chunk // len(items.ids)))
    buffer = np.empty((height, len(items.ids)), items.matrix.dtype)
    for start in range(0, len(queries.ids), height):
        rows = slice(start, start + height)
        chunk = queries.matrix[rows]
        scores = np.matmul(chunk, items.matrix.T, out=buffer[: len(chunk)])
        excluded_slice = slice(*np.searchsorted(excluded_rows, [rows.start, rows.stop]))
        scores[
            excluded_rows[excluded_slice] - start, excluded_columns[excluded_slice]
        ] = -np.inf
        yield rows, scores


def _excluded_indices(
    queries: Vectors, items: Vectors, excluded: np.ndarray
) -> np.ndarray:
    """Convert the excluded id pairs to [query rows, item rows], sorted by query row."""
    indices = np.array([queries.rows_of(excluded[0]), items.rows_of(excluded[1])])
    indices = indices[:, (indices >= 0).all(axis=0)]
    return indices.take(np.argsort(indices[0]), axis=1)


def kth_best_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th best score: the k-th largest of its column-group maxima.

    Only slightly more than k scores pass the bound, at a tenth of the cost of selecting among all columns.
    """
    height, width = scores.shape
    if width <= k:
        return np.full(height, -np.inf)
    group_count = min(width, 8 * k)
    maxima = (
        scores[:, : width - width % group_count]
        .reshape(height, -1, group_count)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]


def dot_products(
    queries: Vectors, items: Vectors, query: np.ndarray, item: np.ndarray
) -> np.ndarray:
    """Return the dot product of each (query, item) pair, using a fixed summation order for reproducibility."""
    scores = np.empty(len(query))
    for start in range(0, len(query), _SINGLE_PAIRS_AT_ONCE):
        chunk = slice(start, start + _SINGLE_PAIRS_AT_ONCE)
        scores[chunk] = (
            queries.matrix.take(query[chunk], axis=0)
            * items.matrix.take(item[chunk], axis=0)
        ).sum(axis=1)
    return scores


def round_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * _TICKS_PER_UNIT + 0.5) / _TICKS_PER_UNIT


def where(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``nonzero`` for a 2D mask, several times faster. Sparse masks are bit-packed and scanned by byte."""
    if np.count_nonzero(mask) > mask.size / 10:
        return np.divmod(np.flatnonzero(mask), mask.shape[1])
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    flat_indices = byte_indices[bit_indices >> 3] << 3 | bit_indices & 7
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]
