"""Prune the items in a tile that cannot be in a query's top k, without scoring them."""

from collections.abc import Iterator

import numpy as np

from shelfrank.functions.matrices import unit_rows
from shelfrank.operators.search.scoring import (
    MatchCriterion,
    Vectors,
    score_lower_bounds,
)

# Number of items scored first to set the lower bounds, and number of query groups with their own upper bound.
_SAMPLE_ITEM_COUNT = 320
_QUERY_GROUPS = 16

# Relative tolerance for the bounds, well above any rounding error.
_MARGIN = 1e-9


def prune_candidates(
    queries: Vectors, items: Vectors, criterion: MatchCriterion, excluded: np.ndarray
) -> Iterator[tuple[Vectors, Vectors]]:
    """Yield query groups, each with a subset of the items guaranteed to contain all of its matches."""
    if criterion.limit is not None:
        max_excluded = np.unique_counts(excluded[0]).counts.max(initial=0)
        items = limit_duplicate_vectors(items, criterion.limit + max_excluded + 1)
    if (
        criterion.cosine
        or criterion.limit is None
        or len(items.ids) < 4 * _SAMPLE_ITEM_COUNT
    ):
        yield queries, items
    else:
        yield from _prune_by_shared_axis(queries, items, criterion, excluded)


def limit_duplicate_vectors(items: Vectors, max_duplicates: int) -> Vectors:
    """Keep up to ``max_duplicates`` copies of each vector. Duplicates tie, so only the smallest ids can rank."""
    order = np.argsort(items.matrix.sum(axis=1), kind="stable")
    is_run_start = np.append(True, np.diff(items.matrix[order], axis=0).any(axis=1))
    positions = np.arange(len(order))
    return items.take(
        order[
            positions - np.maximum.accumulate(positions * is_run_start) < max_duplicates
        ]
    )


def _prune_by_shared_axis(
    queries: Vectors, items: Vectors, criterion: MatchCriterion, excluded: np.ndarray
) -> Iterator[tuple[Vectors, Vectors]]:
    """Prune items using their projection onto the mean query direction.

    Users tend to have similar preferences, so their vectors lie near one axis. A dot product is at most the
    product of the projections onto that axis plus the product of the residual norms. The items with the largest
    projections are scored first to get a lower bound per query, and only items whose upper bound reaches it
    are kept. Based on Abuzaid, Sethi, Bailis and Zaharia (2019).
    """
    axis = unit_rows(unit_rows(queries.matrix).mean(axis=0, keepdims=True))[0]
    item_projections, item_residuals = _decompose_along_axis(items.matrix, axis)
    tolerance = _MARGIN * np.hypot(item_projections, item_residuals)
    sample_items = items.take(
        np.argpartition(-item_projections, _SAMPLE_ITEM_COUNT)[:_SAMPLE_ITEM_COUNT]
    )

    # Normalize the queries so that each group can share an upper bound.
    norms = np.linalg.norm(queries.matrix, axis=1)
    lower_bounds = score_lower_bounds(
        queries, sample_items, criterion, excluded
    ) / np.where(norms > 0, norms, 1)
    query_projections, query_residuals = _decompose_along_axis(
        unit_rows(queries.matrix), axis
    )
    pruning_order = np.argsort(
        query_residuals * np.median(item_residuals) - lower_bounds
    )
    for group in np.array_split(pruning_order, min(_QUERY_GROUPS, len(pruning_order))):
        axis_bounds = np.maximum(
            query_projections[group].max() * item_projections,
            query_projections[group].min() * item_projections,
        )
        candidates = np.flatnonzero(
            axis_bounds + query_residuals[group].max() * item_residuals + tolerance
            >= lower_bounds[group].min()
        )
        if len(candidates):
            yield queries.take(group), items.take(candidates)


def _decompose_along_axis(
    matrix: np.ndarray, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    projections = matrix @ axis
    return projections, np.linalg.norm(matrix - np.outer(projections, axis), axis=1)
