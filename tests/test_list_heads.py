"""Tests for top-k similarity search over a catalogue that spans multiple blocks."""

import numpy as np

from shelfrank import schemas
from shelfrank.operators.search import exact
from tests.usage import measure_shuffle_write_bytes


def test_top_k_neighbors_are_not_shuffled_once_per_catalogue_block(spark):
    vectors = list(enumerate(np.random.default_rng(1).normal(2, 1, (900, 4)).tolist()))
    products = spark.createDataFrame(vectors, schemas.PRODUCT_VECTOR)
    depths = spark.range(300).selectExpr("id AS product_id", "70 AS depth")
    neighbors = exact.find_neighbors_to_depth(products, depths, block_size=300)
    assert 0 < measure_shuffle_write_bytes(spark, neighbors.toArrow) < 40 * 70 * 300
