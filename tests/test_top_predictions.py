"""Tests for top predictions over a multi-block catalogue whose vectors are streamed through the tasks."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators.search import exact, tiles
from shelfrank.operators.search.scoring import Vectors
from tests import brute_force

USERS, PRODUCTS = (
    dict(enumerate(np.random.default_rng(size).normal(size=(size, 10))))
    for size in (3, 40)
)


@pytest.fixture
def tables(spark):
    def create_factors_df(id_col: str, vectors: dict):
        rows = [(id_, vector.tolist()) for id_, vector in vectors.items()]
        return spark.createDataFrame(rows, f"{id_col} bigint, features array<double>")

    return create_factors_df("user_id", USERS), create_factors_df(
        "product_id", PRODUCTS
    )


def test_multi_block_top_predictions_shuffle_only_vectors(tables, capsys):
    exact.top_predictions(*tables, block_size=8).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_top_predictions_are_merged_across_tiles_with_small_arrow_batches(
    spark, tables, set_conf
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rated_pairs = [
        (user, product)
        for user in USERS
        for product in PRODUCTS
        if (user + product) % 3 == 0
    ]
    predictions_df = exact.top_predictions(
        *tables,
        5,
        spark.createDataFrame(rated_pairs, ["user_id", "product_id"]),
        block_size=1,
    )
    expected = brute_force.top_lists(
        USERS, PRODUCTS, 5, excluded=frozenset(rated_pairs)
    )
    assert {
        user: [id_ for id_, _ in entries] for user, entries in predictions_df.collect()
    } == {user: [id_ for id_, _ in entries] for user, entries in expected.items()}


def test_large_catalogue_is_streamed_in_descending_mean_score_order(
    tables, monkeypatch
):
    mean_user = np.mean(list(USERS.values()), axis=0)
    expected_order = sorted(
        PRODUCTS, key=lambda product: -mean_user @ PRODUCTS[product]
    )

    def assert_order_and_rebatch(batches):
        products = pa.Table.from_batches(batches)
        np.testing.assert_array_equal(products["id"], expected_order)
        return map(Vectors.from_arrow, products.to_batches(8))

    monkeypatch.setattr(tiles, "_SLAB_ITEMS", 8)
    monkeypatch.setattr(tiles, "_slabs", assert_order_and_rebatch)
    assert {
        user: [id_ for id_, _ in entries]
        for user, entries in exact.top_predictions(*tables, 5).collect()
    } == {
        user: [id_ for id_, _ in entries]
        for user, entries in brute_force.top_lists(USERS, PRODUCTS, 5).items()
    }


def test_excluded_pairs_are_packed_into_few_rows_per_tile(spark, tables, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    read_query_side = tiles._asking_side

    def read_and_count_rows(batches):
        batches = list(batches)
        rows_read.add(sum(map(len, batches)))
        return read_query_side(batches)

    monkeypatch.setattr(tiles, "_asking_side", read_and_count_rows)
    rated_pairs = [
        (user, product) for user in USERS for product in range(user, 3000, 2)
    ]
    predictions_df = exact.top_predictions(
        *tables, 5, spark.createDataFrame(rated_pairs, "user_id int, product_id int")
    )
    expected = brute_force.top_lists(
        USERS, PRODUCTS, 5, excluded=frozenset(rated_pairs)
    )
    assert {
        user: [id_ for id_, _ in entries] for user, entries in predictions_df.collect()
    } == {user: [id_ for id_, _ in entries] for user, entries in expected.items()}
    assert 0 < rows_read.value < len(rated_pairs) / 100
