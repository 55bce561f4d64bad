"""Tests for queries that fit a model with production settings, checked by brute force on the fitted vectors."""

import math
from collections import Counter

import numpy as np
import pytest
from shelfrank.operators.ratings import split
from shelfrank.plans import saved_model
from shelfrank.plans.streams_sql import STREAM_INGEST_RATINGS
from tests import brute_force, shops
from tests.brute_force import PRODUCT, USER
from tests.compare import rows_of


@pytest.fixture(scope="module")
def ratings(awkward_shop):
    return brute_force.complete(shops.read(awkward_shop, "ratings"))


def flatten_ranked_lists(ranked_lists):
    """Return sorted (query_id, list_rank, id, score) tuples, with scores wrapped for approximate comparison."""
    return [
        (query_id, rank, id_, pytest.approx(score, abs=1e-8))
        for query_id in sorted(ranked_lists)
        for rank, (id_, score) in enumerate(ranked_lists[query_id], 1)
    ]


def test_fold_in_computes_factors_for_new_users_and_products(
    spark, awkward_shop, ratings
):
    saved_factors = [
        brute_force.valid_vectors(shops.read(awkward_shop, f"{kind}_factors"))
        for kind in ("user", "product")
    ]
    expected = []
    for kind, side in (("product", PRODUCT), ("user", USER)):
        fold_in_ratings = [
            r
            for r in ratings
            if r[side] not in saved_factors[side]
            and r[1 - side] in saved_factors[1 - side]
        ]
        counts = Counter(rating[side] for rating in fold_in_ratings)
        for id_, vector in sorted(
            brute_force.solve_factors(
                fold_in_ratings, side, saved_factors[1 - side]
            ).items()
        ):
            expected += [
                (kind, id_, dim, pytest.approx(x, abs=1e-9), counts[id_])
                for dim, x in enumerate(vector, 1)
            ]
    assert rows_of(saved_model.fold_in_newcomers(spark, awkward_shop)) == expected
