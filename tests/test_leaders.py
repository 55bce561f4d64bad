"""Tests that top-k search over streamed item batches is exact, uses bounded memory and avoids scoring every pair."""

import tracemalloc

import numpy as np
import pytest

from shelfrank.operators.search import leaders
from shelfrank.operators.search.scoring import (
    MatchCriterion,
    Vectors,
    find_matches,
    products_into,
)

NO_PAIRS = np.empty((2, 0), np.int64)
PREDICTION_CRITERION = MatchCriterion(cosine=False, above=0.0)


def make_vectors(matrix: np.ndarray, start_id: int = 0) -> Vectors:
    return Vectors(np.arange(len(matrix)) + start_id, matrix)


@pytest.mark.parametrize("scale", [1e-6, 1, 1e18])
@pytest.mark.parametrize("noise", [0, 0.05, 3])
@pytest.mark.parametrize(
    "criterion",
    [
        PREDICTION_CRITERION,
        PREDICTION_CRITERION._replace(round_ties=False),
        MatchCriterion(True, -0.2),
    ],
)
def test_batched_top_k_matches_brute_force_regardless_of_item_order(
    monkeypatch, criterion, noise, scale
):
    monkeypatch.setattr(leaders, "_GROUP_QUERIES", 8)
    monkeypatch.setattr(leaders, "_PIECE_ITEMS", 64)
    rng = np.random.default_rng(1)
    low_rank_matrix = rng.normal(1, 1, (30, 3)) @ rng.normal(size=(3, 12))
    queries = make_vectors(
        (low_rank_matrix + rng.normal(0, noise, low_rank_matrix.shape)) * scale
    )
    items = make_vectors(
        rng.normal(size=(900, 12)) * rng.lognormal(0, 0.5, (900, 1)) * scale
    )
    # Include exact duplicates, and near-duplicates that differ only in double precision.
    items.matrix[::5] = queries.matrix[0]
    items.matrix[1::5] = queries.matrix[1] * rng.normal(1, 1e-8, (180, 12))
    limits = rng.choice([1, 5, 20], 30)
    excluded = np.argwhere(rng.random((32, 900)) < 0.1).T
    limits[3] = 1000

    actual = {}
    batches = map(items.take, np.array_split(rng.permutation(900), 4))
    for query_ids, lengths, item_ids, scores in leaders.find_top_k_lists(
        queries, limits, excluded, batches, criterion
    ):
        for query_id, *entry in zip(np.repeat(query_ids, lengths), item_ids, scores):
            actual.setdefault(query_id, []).append(tuple(entry))
    for row, limit in enumerate(limits):
        (expected,) = find_matches(
            queries.take([row]), items, criterion._replace(limit=limit), excluded
        )
        assert actual.get(row, []) == list(zip(expected.item, expected.score))


def test_peak_memory_does_not_grow_with_item_count():
    def measure_peak_bytes(num_batches: int) -> int:
        rng = np.random.default_rng(2)
        batches = (
            make_vectors(rng.normal(size=(2000, 20)), 2000 * index)
            for index in range(num_batches)
        )
        tracemalloc.start()
        try:
            list(
                leaders.find_top_k_lists(
                    make_vectors(rng.normal(size=(50, 20))),
                    np.full(50, 5),
                    NO_PAIRS,
                    batches,
                    PREDICTION_CRITERION,
                )
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.2 * measure_peak_bytes(3) > measure_peak_bytes(30)


def test_prunes_most_pairs_for_low_rank_queries(monkeypatch):
    full_score_counts = []

    def spy_products_into(buffer, left, right):
        full_score_counts.append(len(left) * len(right) * (left.shape[1] == 30))
        return products_into(buffer, left, right)

    monkeypatch.setattr(leaders, "products_into", spy_products_into)
    rng = np.random.default_rng(3)
    queries = make_vectors(
        rng.normal(size=(500, 4)) @ rng.normal(size=(4, 30))
        + rng.normal(0, 0.05, (500, 30))
    )
    batches = (
        make_vectors(rng.normal(size=(2000, 30)), 2000 * index) for index in range(20)
    )
    list(
        leaders.find_top_k_lists(
            queries, np.full(500, 5), NO_PAIRS, batches, PREDICTION_CRITERION
        )
    )
    assert 0 < sum(full_score_counts) < 0.2 * 500 * 40_000


def test_prunes_most_items_per_group_of_similar_queries(monkeypatch):
    comparison_counts = []

    def spy_products_into(buffer, left, right):
        comparison_counts.append(len(left) * len(right))
        return products_into(buffer, left, right)

    monkeypatch.setattr(leaders, "products_into", spy_products_into)
    rng = np.random.default_rng(4)
    queries = make_vectors(
        rng.normal(1, 0.2, (500, 3)) @ rng.normal(size=(3, 30))
        + rng.normal(0, 0.05, (500, 30))
    )
    batches = (
        make_vectors(rng.normal(size=(2000, 30)), 2000 * index) for index in range(20)
    )
    list(
        leaders.find_top_k_lists(
            queries, np.full(500, 5), NO_PAIRS, batches, PREDICTION_CRITERION
        )
    )
    assert 0 < sum(comparison_counts) < 0.2 * 500 * 40_000


def test_warm_start_prunes_most_pairs_in_first_batch(monkeypatch):
    full_score_counts = []

    def spy_products_into(buffer, left, right):
        full_score_counts.append(len(left) * len(right) * (left.shape[1] >= 30))
        return products_into(buffer, left, right)

    monkeypatch.setattr(leaders, "products_into", spy_products_into)
    rng = np.random.default_rng(5)
    queries = make_vectors(
        rng.normal(1, 0.2, (500, 3)) @ rng.normal(size=(3, 30))
        + rng.normal(0, 0.05, (500, 30))
    )
    items = make_vectors(rng.normal(size=(8000, 30)))
    top_k_lists = leaders.find_top_k_lists(
        queries, np.full(500, 5), NO_PAIRS, [items], PREDICTION_CRITERION
    )
    query_ids, _, item_ids, _ = map(np.concatenate, zip(*top_k_lists))
    expected = np.argsort(-queries.matrix @ items.matrix.T)[:, :5]
    np.testing.assert_array_equal(
        item_ids.reshape(500, 5)[np.argsort(query_ids)], expected
    )
    assert 0 < sum(full_score_counts) < 0.3 * 500 * 8000
