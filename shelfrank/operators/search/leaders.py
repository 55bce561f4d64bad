"""Exact top-k search for a block of queries within one task, streaming the items in batches.

Only the queries and their current best matches stay in memory. Those matches give each query a lower bound
on the score of any further match. Each query group initializes its bounds by scoring its most promising items first.

Factor vectors lie mostly along a few principal directions. A *reduced vector* (``outlines``) holds the
projection onto those directions plus the residual norm, so the dot product of two reduced vectors is a cheap
upper bound on that of the full vectors. A group of similar queries scores only the items whose upper bound
reaches one of the queries' lower bounds. Most items are pruned before that, for the whole group at once,
using the bounding box of the group's reduced vectors.
Based on Li, Chan, Yiu and Mamoulis (2017).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from shelfrank.functions.matrices import unit_rows
from shelfrank.operators.search.pruning import limit_duplicate_vectors
from shelfrank.operators.search.scoring import (
    TICK,
    MatchCriterion,
    Vectors,
    kth_best_lower_bound,
    dot_products,
    products_into,
    round_scores,
    float32_error_bound,
    where,
)

_GROUP_QUERIES = 2**7
_PIECE_ITEMS = 2**13
_PILOT_ITEMS = 2**10
_DIRECTIONS = 6

# Number of items whose dot products with one query group fit in the CPU cache.
_CACHED_ITEMS = 2**10

# Number of item ranges that skip the reduced-vector filter after it prunes less than a third of its input.
_STRETCHES_UNASKED = 1

# Tolerance for the bounding-box filter, well above its float32 rounding error.
_BOX_SLACK = 1e-4

# Relative tolerance for the lower bounds, since very large scores many ticks apart can tie after rounding.
_MARGIN = 1e-12


class TopKLists(NamedTuple):
    """Query ids, their list lengths, and the flattened entries ordered by query and descending score."""

    query_ids: np.ndarray
    lengths: np.ndarray
    item_ids: np.ndarray
    scores: np.ndarray


def find_top_k_lists(
    queries: Vectors,
    limits: np.ndarray,
    excluded: np.ndarray,
    item_batches: Iterable[Vectors],
    criterion: MatchCriterion,
) -> Iterator[TopKLists]:
    """Return each query's top ``limits`` items, omitting empty lists. ``excluded`` is [query ids, item ids]."""
    max_duplicates = (
        limits.max() + np.unique_counts(excluded[0]).counts.max(initial=0) + 1
    )
    if criterion.cosine:
        excluded = np.hstack([excluded, [queries.ids, queries.ids]])
    block = None
    for items in item_batches:
        items = limit_duplicate_vectors(items, max_duplicates)
        items = items.unit() if criterion.cosine else items
        block = block or _QueryBlock(queries, limits, excluded, criterion, items)
        block.meet(items)
    return (group.lists() for group in (block.groups if block else ()))


class _ItemBlock:
    """A batch of items prepared for pruning and float32 scoring.

    ``scaled`` holds the vectors scaled to a norm of at most 1, which bounds the float32 error, and ``outlines``
    holds their reduced vectors. Both have a trailing coordinate of 1. ``offsets`` stacks the positive and
    then the negative deviations of the reduced vectors from their mean, ``centre``.
    """

    def __init__(self, items: Vectors, directions: np.ndarray):
        self.items = items
        self.longest = np.linalg.norm(items.matrix, axis=1).max() or 1.0
        self.scaled = np.ones((len(items.ids), items.matrix.shape[1] + 1), np.float32)
        np.divide(items.matrix, self.longest, out=self.scaled[:, :-1])
        self.outlines = np.vstack(
            [
                _outlines(chunk / self.longest, directions)
                for chunk in _pieces(items.matrix)
            ]
        )
        self.centre = self.outlines.mean(axis=0)
        offsets = np.ascontiguousarray((self.outlines - self.centre).T)
        self.offsets = np.vstack([offsets.clip(min=0), offsets.clip(max=0)])


class _QueryBlock:
    """A block of queries split into ``groups``.

    ``sample_items`` guides the choice of directions and groups, which affects performance but not results.
    """

    def __init__(
        self,
        queries: Vectors,
        limits: np.ndarray,
        excluded: np.ndarray,
        criterion: MatchCriterion,
        sample_items: Vectors,
    ):
        self._directions = _principal_directions(queries.matrix, sample_items.matrix)
        reduced_queries = np.vstack(
            [
                _outlines(unit_rows(chunk), self._directions)
                for chunk in _pieces(queries.matrix)
            ]
        )
        weights = np.linalg.norm(
            _ItemBlock(sample_items, self._directions).outlines, axis=0
        )
        group_rows = list(
            _group_nearby_points(reduced_queries * weights, np.arange(len(limits)))
        )
        buffer = np.empty(_GROUP_QUERIES * max(_PIECE_ITEMS, _CACHED_ITEMS), np.float32)
        self.groups = [
            _QueryGroup(
                queries, rows, reduced_queries[rows], limits[rows], criterion, buffer
            )
            for rows in group_rows
        ]

        positions = np.append(np.argsort(np.concatenate(group_rows)), -1).astype(
            np.int32
        )[queries.rows_of(excluded[0])]
        order = np.argsort(positions)
        self._barred_places = positions[order]
        self._barred_ids = excluded[1, order]

    def meet(self, items: Vectors) -> None:
        item_block = _ItemBlock(items, self._directions)
        columns = items.rows_of(self._barred_ids)
        group_indices, rows = np.divmod(
            self._barred_places[columns >= 0], _GROUP_QUERIES
        )
        columns = columns[columns >= 0]
        offsets = np.searchsorted(group_indices, np.arange(len(self.groups) + 1))
        for group, start, stop in zip(self.groups, offsets, offsets[1:]):
            group.meet(item_block, rows[start:stop], columns[start:stop])


class _QueryGroup:
    """Queries from one block that are scored together, with their top-k candidates as (row, item id, score)."""

    def __init__(
        self,
        block: Vectors,
        member_rows: np.ndarray,
        reduced_queries: np.ndarray,
        limits: np.ndarray,
        criterion: MatchCriterion,
        buffer: np.ndarray,
    ):
        self._block = block
        self._members = member_rows
        self._outlines = reduced_queries
        self._limits = limits
        self._criterion, self._buffer = criterion, buffer
        self._floors = np.full(len(limits), criterion.above - 2 * TICK)
        self._found = [(np.empty(0, np.int16), np.empty(0, np.int64), np.empty(0))]
        self._room = int(limits.sum())
        self._fresh = 0
        self._seen = 0
        self._unasked = 0
        queries = self._queries()
        self._lengths = np.linalg.norm(queries.matrix, axis=1)
        self._error = float32_error_bound(queries)
        self._units = np.pad(
            unit_rows(queries.matrix).astype(np.float32), [(0, 0), (0, 1)]
        )

    def meet(
        self,
        item_block: _ItemBlock,
        excluded_rows: np.ndarray,
        excluded_columns: np.ndarray,
    ) -> None:
        scale = np.maximum(self._lengths * item_block.longest, np.finfo(float).tiny)
        unit_queries = self._units
        error = self._error
        for candidates in self._worth_scoring(item_block, scale):
            for start in range(0, len(candidates), _PIECE_ITEMS):
                columns = candidates[start : start + _PIECE_ITEMS]
                thresholds = self._bars(scale)
                scores = products_into(
                    self._buffer,
                    unit_queries[:, :-1],
                    item_block.scaled.take(columns, axis=0)[:, :-1],
                )
                if len(excluded_rows):
                    positions = np.searchsorted(columns[:-1], excluded_columns)
                    in_chunk = columns[positions] == excluded_columns
                    scores[excluded_rows[in_chunk], positions[in_chunk]] = -np.inf
                is_candidate = scores >= thresholds[:, None]
                if np.count_nonzero(is_candidate) > 2 * self._room:
                    kth_best = kth_best_lower_bound(scores, self._limits.max())
                    is_candidate &= (
                        scores
                        >= _to_float32_thresholds(
                            kth_best - (error + 2 * TICK / scale)
                        )[:, None]
                    )
                rows, positions = where(is_candidate)
                self._add(item_block.items, rows, columns[positions])

    def lists(self) -> TopKLists:
        self._raise_floors()
        rows, ids, scores = self._listed()
        matched_rows, lengths = np.unique(rows, return_counts=True)
        return TopKLists(
            self._block.ids[self._members[matched_rows]], lengths, ids, scores
        )

    def _queries(self) -> Vectors:
        queries = Vectors(
            self._members,
            self._block.matrix.take(self._members, axis=0).astype(np.float64),
        )
        return queries.unit() if self._criterion.cosine else queries

    def _bars(self, scale: np.ndarray) -> np.ndarray:
        return _to_float32_thresholds(self._floors / scale - self._error)

    def _worth_scoring(
        self, item_block: _ItemBlock, scale: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted chunks of candidate item indices, each pruned with the lower bounds from earlier chunks."""
        is_pending = np.ones(len(item_block.scaled), bool)
        if not self._seen:
            group_scores = item_block.scaled[:, :-1] @ self._units[:, :-1].sum(axis=0)
            sample_size = min(_PILOT_ITEMS, len(is_pending))
            is_pending[np.argpartition(group_scores, -sample_size)[-sample_size:]] = (
                False
            )
            yield np.flatnonzero(~is_pending)
        for item_range in self._stretches(len(is_pending)):
            yield self._within_reach(
                item_block,
                item_range,
                is_pending[item_range],
                self._bars(scale) - 2 * self._error,
            )

    def _stretches(self, item_count: int) -> Iterator[slice]:
        """Yield item ranges of doubling size, since the lower bounds rise more slowly as more items are seen."""
        start = 0
        while start < item_count:
            stop = min(item_count, start + max(_PIECE_ITEMS, self._seen))
            yield slice(start, stop)
            start, self._seen = stop, self._seen + stop - start

    def _within_reach(
        self,
        item_block: _ItemBlock,
        item_range: slice,
        is_pending: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return the pending items that may reach any query's threshold, applying cheaper, coarser filters first."""
        self._outlines[:, -1] = self._units[:, -1] = -thresholds
        corners = np.append(self._outlines.max(axis=0), self._outlines.min(axis=0))
        min_gain = -(self._outlines @ item_block.centre).max() - _BOX_SLACK
        box_candidates = candidates = item_range.start + np.flatnonzero(
            is_pending & (corners @ item_block.offsets[:, item_range] >= min_gain)
        )
        if self._unasked:
            self._unasked -= 1
        else:
            candidates = self._reaching(
                self._outlines, item_block.outlines, box_candidates
            )
            self._unasked = (
                _STRETCHES_UNASKED
                if len(candidates) > 2 / 3 * len(box_candidates)
                else 0
            )
        return self._reaching(self._units, item_block.scaled, candidates)

    def _reaching(
        self, queries: np.ndarray, items: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the item ``rows`` that have a non-negative dot product with at least one query."""
        max_scores = np.empty(len(rows), np.float32)
        for start in range(0, len(rows), _CACHED_ITEMS):
            chunk = slice(start, start + _CACHED_ITEMS)
            products_into(self._buffer, queries, items.take(rows[chunk], axis=0)).max(
                axis=0, out=max_scores[chunk]
            )
        return rows[max_scores >= 0]

    def _add(self, items: Vectors, rows: np.ndarray, columns: np.ndarray) -> None:
        scores = dot_products(self._queries(), items, rows, columns)
        scores = round_scores(scores) if self._criterion.cosine else scores
        selected = np.flatnonzero(scores > self._criterion.above)
        self._found.append(
            (
                rows[selected].astype(np.int16),
                items.ids[columns[selected]],
                scores[selected],
            )
        )
        self._fresh += len(selected)
        if self._fresh > self._room / 4:
            self._raise_floors()

    def _raise_floors(self) -> None:
        """Update the lower bounds and drop candidates below them.

        Tie-breaking is slower, so it is deferred until ties accumulate.
        """
        rows, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.argsort(-scores)
        order = order[np.argsort(rows[order], kind="stable")]
        counts = np.bincount(rows, minlength=len(self._limits))
        is_full = counts >= self._limits
        kth_best = scores[
            order[(np.cumsum(counts) - counts + self._limits - 1)[is_full]]
        ]
        self._floors[is_full] = kth_best - 2 * TICK - _MARGIN * np.abs(kth_best)
        selected = order[scores[order] >= np.repeat(self._floors, counts)]
        self._found, self._fresh = [
            (rows[selected], ids[selected], scores[selected])
        ], 0
        if len(selected) > 1.5 * self._room:
            self._found = [self._listed()]

    def _listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ((rows, ids, scores),) = self._found
        order = np.lexsort(
            [
                ids,
                -(round_scores(scores) if self._criterion.round_ties else scores),
                rows,
            ]
        )
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        order = order[ranks < self._limits[rows]]
        return rows[order], ids[order], scores[order]


def _to_float32_thresholds(scaled_scores: np.ndarray) -> np.ndarray:
    return scaled_scores.clip(-2, 2).astype(np.float32)


def _pieces(matrix: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, len(matrix), _PIECE_ITEMS)
    return (
        matrix[start : start + _PIECE_ITEMS].astype(np.float64, copy=False)
        for start in starts
    )


def _principal_directions(*matrices: np.ndarray) -> np.ndarray:
    """Return the principal directions of the matrix with the smallest residual.

    A small residual on either side of the dot product tightens the upper bound.
    """
    moments = (
        sum(normalized.T @ normalized for normalized in map(unit_rows, _pieces(matrix)))
        / len(matrix)
        for matrix in matrices
    )
    best = min(
        map(np.linalg.eigh, moments),
        key=lambda result: result.eigenvalues[:-_DIRECTIONS].sum(),
    )
    return best.eigenvectors[:, -_DIRECTIONS:]


def _outlines(matrix: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return each row's reduced vector with a trailing 1, which queries replace with their negated threshold."""
    projections = matrix @ directions
    residual_norms = np.linalg.norm(matrix - projections @ directions.T, axis=1)
    return np.column_stack([projections, residual_norms, np.ones(len(matrix))]).astype(
        np.float32
    )


def _group_nearby_points(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Group rows by recursively splitting on the highest-variance coordinate. All groups but the last are full."""
    if len(rows) <= _GROUP_QUERIES:
        yield rows
    else:
        rows = rows[np.argsort(points[rows, points[rows].var(axis=0).argmax()])]
        split_index = max(1, len(rows) // (2 * _GROUP_QUERIES)) * _GROUP_QUERIES
        yield from _group_nearby_points(points, rows[:split_index])
        yield from _group_nearby_points(points, rows[split_index:])
