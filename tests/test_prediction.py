"""Tests for sharded prediction: vectors are shuffled once per shard, and hot users are split across shards."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from shelfrank.functions.matrices import to_lists
from shelfrank.operators.factorization import model as factor_model
from shelfrank.operators.factorization.model import FactorModel
from shelfrank.operators.shards import SHARD_COLUMN, Shards
from tests.usage import measure_shuffle_write_bytes


def test_vectors_are_not_shuffled_with_every_pair(spark, as_if_large, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "16"})
    user_factors, product_factors = (
        np.random.default_rng(1).normal(size=(2, 500, 200)).astype(np.float32)
    )
    tables = ({"user_id": np.arange(500)}, {"product_id": np.arange(500)})
    tables = (
        pa.table(ids | {"features": to_lists(matrix)})
        for ids, matrix in zip(tables, (user_factors, product_factors))
    )
    model = FactorModel(*map(spark.createDataFrame, tables))
    results = []
    pairs = spark.range(50_000).select(
        *(pmod(xxhash64("id", lit(salt)), lit(500)) for salt in range(2))
    )
    pairs = pairs.toDF("user_id", "product_id")

    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: results.append(model.predict(pairs).toArrow())
        )
        < 110 * 50_000
    )
    user_ids, product_ids, _, predictions = (
        column.to_numpy() for column in results[0].columns
    )
    assert len(predictions) == 50_000
    np.testing.assert_allclose(
        predictions,
        np.vecdot(user_factors[user_ids].astype(float), product_factors[product_ids]),
        atol=1e-9,
    )


def test_only_hot_keys_are_split_across_shards(spark):
    key = when(col("id") % 10 == 0, col("id") % 1000)
    shards = Shards.deal(
        spark.range(10_000).withColumn("key", key), "key", 1000, spread_by=["id"]
    )
    shard_sizes = [
        size for _, size in shards.facts.groupBy(SHARD_COLUMN).count().collect()
    ]
    assert sum(shard_sizes) == 10_000
    assert max(shard_sizes) < 1500
    assert shards.facts.dropna().select("key", SHARD_COLUMN).distinct().count() == 100


def test_vector_shuffle_does_not_grow_with_pair_count_for_same_ids(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(factor_model, "_PAIRS_PER_SHARD", 1000)
    vectors = np.random.default_rng(2).normal(size=(100, 2000)).astype(np.float32)
    tables = (
        pa.table({id_column: np.arange(100), "features": to_lists(vectors)})
        for id_column in ("user_id", "product_id")
    )
    model = FactorModel(*map(spark.createDataFrame, tables))
    results = []

    def measure_predict_shuffle_bytes(num_pairs: int) -> int:
        pairs = spark.range(num_pairs).select(
            *(pmod(xxhash64("id", lit(salt)), lit(100)) for salt in range(2))
        )
        return measure_shuffle_write_bytes(
            spark,
            lambda: results.append(
                model.predict(pairs.toDF("user_id", "product_id")).toArrow()
            ),
        )

    assert measure_predict_shuffle_bytes(16_000) < 1.2 * measure_predict_shuffle_bytes(
        4000
    )
    user_ids, product_ids, _, predictions = (
        column.to_numpy() for column in results[0].columns
    )
    assert len(predictions) == 16_000
    np.testing.assert_allclose(
        predictions,
        (vectors.astype(float) @ vectors.T)[user_ids, product_ids],
        atol=1e-9,
    )


def test_shards_stay_small_when_facts_share_no_dimension_rows(spark):
    facts = spark.range(16_000).withColumn("other", col("id"))
    assert (
        Shards.deal(facts, "id", 1000, spread_by=["other"], shared="other").count == 16
    )
