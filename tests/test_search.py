"""Tests for exact search against a brute-force reference, and for approximate search recall."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.matrices import to_lists
from shelfrank.operators.factorization.model import FactorModel
from shelfrank.operators.ratings import get_rated_pairs
from shelfrank.operators.search import approximate, exact
from shelfrank.operators.search.pruning import prune_candidates
from shelfrank.operators.search.scoring import MatchCriterion, Vectors, find_matches
from shelfrank.plans import saved_model
from shelfrank.session import truncate_lineage
from shelfrank.sources.inputs import Inputs
from tests import brute_force, shops
from tests.compare import rows_of
from tests.usage import measure_shuffle_write_bytes

parametrize_shops = pytest.mark.parametrize("shop", ["large_shop", "awkward_shop"])


@pytest.fixture
def model(spark, awkward_shop):
    inputs = Inputs(spark, awkward_shop)
    return FactorModel.from_saved(inputs.user_factors, inputs.product_factors)


def assert_ranked_lists_match(actual_df, expected):
    actual = dict(actual_df.collect())
    assert {
        query_id: [id_ for id_, _ in entries] for query_id, entries in actual.items()
    } == {
        query_id: [id_ for id_, _ in entries] for query_id, entries in expected.items()
    }
    for query_id, entries in actual.items():
        assert [score for _, score in entries] == pytest.approx(
            [score for _, score in expected[query_id]], abs=1e-9
        )


def test_top_predictions_are_merged_across_tiles(spark, model, awkward_shop):
    rated_df = get_rated_pairs(Inputs(spark, awkward_shop).ratings)
    users = brute_force.collect_vectors(model.users)
    products = brute_force.collect_vectors(model.products)
    expected = brute_force.top_lists(
        users, products, 5, excluded=frozenset(rows_of(rated_df))
    )
    assert_ranked_lists_match(
        exact.top_predictions(model.users, model.products, 5, rated_df, block_size=16),
        expected,
    )


@pytest.mark.parametrize(("length", "block_size"), [(None, 16), (None, 3), (4, 16)])
def test_similar_products_are_merged_across_tiles(model, length, block_size):
    expected = brute_force.similar_lists(
        brute_force.collect_vectors(model.products), length
    )
    assert_ranked_lists_match(
        exact.find_similar_products(
            model.products, length=length, block_size=block_size
        ),
        expected,
    )


def test_multi_block_unbounded_search_shuffles_only_vectors(model, capsys):
    exact.find_similar_products(model.products, block_size=16).explain()
    assert (
        "Exchange" not in capsys.readouterr().out.partition("FlatMapGroupsInArrow")[0]
    )


def test_multi_block_top_k_search_shuffles_only_vectors(model, capsys):
    exact.find_similar_products(model.products, length=4, block_size=16).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_top_k_lists_are_merged_across_tasks(model):
    expected = brute_force.similar_lists(brute_force.collect_vectors(model.products), 4)
    assert_ranked_lists_match(
        exact.find_similar_products(model.products, length=4, block_size=3), expected
    )


def test_neighbors_respect_per_product_depth_across_tiles(spark, model):
    full_lists = brute_force.similar_lists(brute_force.collect_vectors(model.products))
    depths = {id_: 1 + id_ % 40 for id_ in list(full_lists)[::2]}
    depths_df = spark.createDataFrame(depths.items(), ["product_id", "depth"])
    neighbors_df = exact.find_neighbors_to_depth(
        model.products, depths_df, block_size=16
    )
    assert_ranked_lists_match(
        neighbors_df, {id_: full_lists[id_][:depth] for id_, depth in depths.items()}
    )


@pytest.mark.parametrize("block_size", [1, 100])
def test_scores_round_half_up_regardless_of_block_size(spark, block_size):
    user_df = spark.createDataFrame(
        [(1, [1.0])], "user_id bigint, features array<double>"
    )
    scores = [2**-10, 0.000976563, 0.000976563, 0.000976563]
    vectors = [(id_, [score]) for id_, score in enumerate(scores)]
    products_df = spark.createDataFrame(
        vectors, "product_id bigint, features array<double>"
    )
    assert_ranked_lists_match(
        exact.top_predictions(user_df, products_df, block_size=block_size),
        {1: list(enumerate(scores))},
    )


def test_threshold_sweep_is_independent_of_block_size(model):
    small_blocks_df = exact.sweep_thresholds(model.products, block_size=16)
    assert rows_of(small_blocks_df) == rows_of(exact.sweep_thresholds(model.products))


def test_similarity_threshold_is_exclusive(spark):
    vectors = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [2.0, 4.0, 2.0, 1.0]),
        (3, [3.0, -4.0, 0.0, 0.0]),
        (4, [0.0] * 4),
    ]
    products_df = spark.createDataFrame(
        vectors, "product_id bigint, features array<float>"
    )
    assert rows_of(exact.find_similar_products(products_df)) == [
        (1, [(3, 0.6)]),
        (3, [(1, 0.6)]),
    ]


def tile(
    seed: int, agreement: float, query_count: int = 60
) -> tuple[Vectors, Vectors, np.ndarray]:
    """Generate random queries, items and excluded pairs for one tile.

    ``agreement`` biases the queries towards a common direction. Item norms vary widely, and a third of the
    items are duplicates.
    """
    rng = np.random.default_rng(seed)
    queries = rng.normal(size=(query_count, 8)) + agreement * rng.normal(size=8)
    items = rng.normal(size=(3000, 8)) * rng.lognormal(0, 0.5, (3000, 1))
    items[::3] = items[np.argmax(items @ queries[0])]
    top_items = np.argsort(-items @ queries[0], kind="stable")[: rng.integers(0, 1500)]
    excluded = np.array([np.zeros_like(top_items), top_items])
    return (
        Vectors(np.arange(query_count), queries),
        Vectors(np.arange(3000), items),
        excluded,
    )


def collect_matched_ids(blocks, criterion, excluded) -> list[tuple]:
    results = [
        (q, i, matches)
        for q, i in blocks
        for matches in find_matches(q, i, criterion, excluded)
    ]
    pairs = [
        pair
        for q, i, matches in results
        for pair in zip(q.ids[matches.query], i.ids[matches.item])
    ]
    return sorted(pairs, key=lambda pair: pair[0])


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0, 0.5, 3, 100]),
    st.sampled_from([1, 20, 400]),
    st.booleans(),
)
def test_pruning_preserves_results(seed, agreement, limit, cosine):
    queries, items, excluded = tile(seed, agreement)
    criterion = MatchCriterion(cosine=cosine, above=0.0, limit=limit)
    pruned = prune_candidates(queries, items, criterion, excluded)
    assert collect_matched_ids(pruned, criterion, excluded) == collect_matched_ids(
        [(queries, items)], criterion, excluded
    )


@pytest.mark.parametrize("scale", [1e-12, 1, 1e18])
def test_float32_prefilter_preserves_float64_ranking(scale):
    rng = np.random.default_rng(5)
    queries = Vectors(np.arange(10), rng.random((10, 50)) * scale)
    items = Vectors(
        np.arange(500), (rng.random(50) + rng.normal(0, 1e-8, (500, 50))) * scale
    )
    expected = brute_force.top_lists(dict(zip(*queries)), dict(zip(*items)), 20)
    actual = collect_matched_ids(
        [(queries, items)],
        MatchCriterion(cosine=False, above=0.0, limit=20),
        np.empty((2, 0), int),
    )
    assert actual == [
        (query, item) for query, entries in expected.items() for item, _ in entries
    ]


def test_pruning_skips_most_pairs_for_similar_queries():
    queries, items, excluded = tile(seed=1, agreement=8, query_count=1000)
    blocks = prune_candidates(
        queries,
        items,
        MatchCriterion(cosine=False, above=0.0, limit=20),
        excluded[:, :0],
    )
    assert sum(len(q.ids) * len(i.ids) for q, i in blocks) < 0.2 * len(
        queries.ids
    ) * len(items.ids)


def as_matrix(vectors: brute_force.Vectors) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array(sorted(vectors))
    return ids, np.array([vectors[id_] for id_ in ids])


def assert_min_recall(ranked_df, queries, items, threshold, skip_self=False):
    """Assert that ``ranked_df`` (query, list_rank, item, score) holds valid top-20 lists with at least 90% recall."""
    (query_ids, query_matrix), (item_ids, item_matrix) = as_matrix(queries), as_matrix(
        items
    )
    scores = query_matrix @ item_matrix.T
    if skip_self:
        np.fill_diagonal(scores, -np.inf)
    top_scores = np.partition(scores, -20, axis=1)[:, -20:]
    query, rank, item, score = (
        column.to_numpy()
        for column in ranked_df.orderBy(ranked_df.columns[:2]).toArrow().columns
    )
    query = np.searchsorted(query_ids, query)
    item = np.searchsorted(item_ids, item)

    np.testing.assert_allclose(score, scores[query, item], atol=1e-9)
    assert (score > threshold).all()
    assert (rank == np.arange(len(query)) - np.searchsorted(query, query) + 1).all()
    assert rank.max() <= 20
    assert (np.diff(score)[rank[1:] > 1] <= 1e-9).all()
    assert len(set(zip(query, item))) == len(query)
    assert (score >= top_scores.min(axis=1)[query] - 1e-9).sum() >= 0.9 * (
        top_scores > threshold
    ).sum()
    return set(query), set(np.flatnonzero(top_scores.min(axis=1) > threshold))


@parametrize_shops
def test_approximate_top_products_meet_min_recall_and_user_coverage(
    spark, shop, request
):
    shop_dir = request.getfixturevalue(shop)
    users, products = (
        brute_force.valid_vectors(shops.read(shop_dir, f"{kind}_factors"))
        for kind in ("user", "product")
    )
    ranked_df = saved_model.approx_user_top_products(spark, shop_dir)
    users_with_results, users_with_full_exact_list = assert_min_recall(
        ranked_df, users, products, 0
    )
    assert users_with_full_exact_list <= users_with_results


def create_sparse_catalogue(spark, size: int):
    """Generate mostly dissimilar products, with a fifth of them in clusters of four.

    Return the products and the upper-triangular cosine similarity matrix of the clustered subset.
    """
    rng = np.random.default_rng(size)
    matrix = rng.normal(size=(size, 50))
    matrix[: size // 5] = 0.5 * matrix[: size // 5] + np.repeat(
        rng.normal(size=(size // 20, 50)), 4, axis=0
    )
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    products_df = spark.createDataFrame(
        pa.table({"product_id": np.arange(size), "features": to_lists(matrix)})
    )
    return truncate_lineage(products_df), np.triu(
        matrix[: size // 5] @ matrix[: size // 5].T, 1
    )


def test_recall_holds_and_scored_fraction_decreases_as_sparse_catalogue_grows(spark):
    scored_fractions = []
    for size in (4000, 24_000):
        products_df, cosines = create_sparse_catalogue(spark, size)
        pairs, neighbors = approximate.find_similar_pairs(
            products_df, 0.7
        ), approximate.find_nearest_products(products_df, 0.7)
        assert pairs.found.count() >= 0.95 * (cosines > 0.7).sum()
        assert (
            sum(len(row.recommends) for row in neighbors.found.collect())
            >= 0.9 * 2 * (cosines > 0.7).sum()
        )
        scored_fractions.append(np.array([pairs.scored_share, neighbors.scored_share]))
    assert (scored_fractions[1] < 0.6 * scored_fractions[0]).all()


def create_clustered_catalogue(spark, size: int):
    """Generate products in four large clusters, where nearly all pairs within a cluster are similar."""
    rng = np.random.default_rng(size)
    matrix = (
        0.8 * rng.normal(size=(size, 50))
        + rng.normal(size=(4, 50))[np.arange(size) % 4]
    ).astype(np.float32)
    return truncate_lineage(
        spark.createDataFrame(
            pa.table({"product_id": np.arange(size), "features": to_lists(matrix)})
        )
    )


def test_approximate_pairs_are_unique_and_not_shuffled(spark):
    products_df = create_clustered_catalogue(spark, 3000)
    results = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        lambda: results.append(
            approximate.find_similar_pairs(products_df).found.toArrow()
        ),
    )
    assert (
        results[0].group_by(["product_id", "similar_id"]).aggregate([]).num_rows
        == results[0].num_rows
        > 900_000
    )
    assert 0 < shuffle_bytes < 2500 * 3000


def test_approximate_neighbors_do_not_shuffle_vectors_or_lists_per_cell(spark):
    products_df = create_clustered_catalogue(spark, 8000)
    assert (
        0
        < measure_shuffle_write_bytes(
            spark,
            lambda: approximate.find_nearest_products(products_df).found.toArrow(),
        )
        < 6000 * 8000
    )
