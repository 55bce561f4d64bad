"""Tests that per-task similarity search without a limit is complete, memory-bounded and needs few item scans."""

import numpy as np
import pytest

from shelfrank.operators.search import scoring
from shelfrank.operators.search.scoring import MatchCriterion, Vectors, find_matches


def make_random_vectors(count: int, mean: float = 0) -> Vectors:
    return Vectors(
        np.arange(count), np.random.default_rng(1).normal(mean, 1, (count, 8))
    )


def test_large_catalogue_is_scanned_once_for_hundreds_of_queries(monkeypatch):
    items = make_random_vectors(300_000)
    scanned_counts = []
    matmul = np.matmul
    monkeypatch.setattr(
        np,
        "matmul",
        lambda left, right, out: scanned_counts.append(right.shape[1])
        or matmul(left, right, out),
    )
    list(
        find_matches(
            items.take(np.arange(200)), items, MatchCriterion(cosine=True, above=0.9)
        )
    )
    assert sum(scanned_counts) == 300_000


@pytest.mark.parametrize(("mean", "above"), [(0, 0.8), (0, -1.0), (2, 0.4), (0, 1.0)])
def test_returns_all_matches_in_bounded_batches(monkeypatch, mean, above):
    monkeypatch.setattr(scoring, "_PAIRS_AT_ONCE", 3000)
    monkeypatch.setattr(scoring, "_CACHED_PAIRS", 1024)
    vectors = make_random_vectors(300, mean)
    is_excluded = np.random.default_rng(2).random((300, 300)) < 0.1
    match_batches = list(
        find_matches(
            vectors,
            vectors,
            MatchCriterion(cosine=True, above=above),
            np.argwhere(is_excluded).T,
        )
    )
    assert max(len(batch.query) for batch in match_batches) <= 3000 + 1024

    query, item = np.nonzero(~is_excluded & ~np.eye(300, dtype=bool))
    score = scoring.pair_cosines(vectors, query, item)
    order = np.lexsort([item, -score, query])
    np.testing.assert_array_equal(
        np.hstack(match_batches),
        np.array([query, item, score])[:, order[score[order] > above]],
    )
