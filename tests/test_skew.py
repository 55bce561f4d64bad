"""Tests that skew-handling operators return complete results and distribute hot keys across tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, collect_list, desc, sort_array, when, xxhash64

from shelfrank.operators import joins
from shelfrank.operators.groups import connected_components
from shelfrank.operators.ranking import (
    add_rolling_aggregate,
    add_global_row_number,
    top_k,
)
from shelfrank.operators.ratings import complete
from shelfrank.session import truncate_lineage
from tests.compare import rows_of

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def final_plan(capsys):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one key accounts for 90% of the rows."""
    key = when(col("id") % 10 > 0, -1).otherwise(col("id"))
    return spark.range(0, 30_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(skewed, set_conf, final_plan, how):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    assert "skew=true" in final_plan(
        joins.lookup(skewed, skewed.groupBy("key").count(), "key", how)
    )


def test_lookup_without_hot_ids_reuses_partitioning_of_both_sides(skewed, final_plan):
    counts_df = skewed.groupBy("key").count()
    max_df = skewed.groupBy("key").max("value")
    assert (
        final_plan(joins.lookup(counts_df, max_df, "key", hot_ids=False)).count(
            "Exchange"
        )
        == 2
    )
    assert final_plan(joins.lookup(counts_df, max_df, "key")).count("Exchange") == 3


def test_lookup_broadcasts_only_within_limit(skewed, final_plan):
    lookup_df = skewed.select("key").distinct()
    assert "Broadcast" in final_plan(
        joins.lookup(skewed, lookup_df, "key", at_most=joins.MAX_BROADCAST_IDS)
    )
    assert "Broadcast" not in final_plan(
        joins.lookup(skewed, lookup_df, "key", at_most=joins.MAX_BROADCAST_IDS + 1)
    )


@pytest.mark.parametrize(
    ("filter_limit", "broadcast_limit", "step"),
    [
        (3, 3, " IN ("),
        (2, 3, " IN ("),
        (1, 3, "BroadcastHashJoin"),
        (1, 2, "BroadcastHashJoin"),
        (1, 1, "hashpartitioning"),
    ],
)
def test_all_id_filter_strategies_return_same_rows(
    spark, monkeypatch, final_plan, filter_limit, broadcast_limit, step
):
    monkeypatch.setattr(joins, "MAX_FILTER_IDS", filter_limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_limit)
    df = spark.createDataFrame(
        [(-(2**63), "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")],
        "key bigint, v string",
    )
    ids = joins.IdSet(
        spark.createDataFrame([(2,), (2,), (-(2**63),)], "id bigint"), at_most=3
    )
    assert step in final_plan(ids.narrow(df, "key"))
    assert rows_of(ids.narrow(df, "key")) == [(-(2**63), "a"), (2, "b"), (2, "b")]


def test_top_k_applies_partial_limit_before_shuffle(skewed, final_plan):
    assert "row_number(), 5, Partial" in final_plan(
        top_k(skewed, ["key"], ["value"], 5)
    )


def test_global_row_number_and_running_sum_span_range_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    numbered_df = add_global_row_number(
        spark.createDataFrame(values, "bigint"),
        [desc("value")],
        "rank",
        running_sum_of="value",
    )
    sorted_values = sorted(values, reverse=True)
    expected = zip(
        sorted_values, range(1, 501), accumulate(sorted_values), [sum(values)] * 500
    )
    assert rows_of(numbered_df) == sorted(expected)


@pytest.mark.parametrize(
    ("reach", "max_window_rows"), [(1, 7), (5, 7), (20, 7), (5, 1000)]
)
def test_rolling_aggregate_over_split_key_matches_single_window(
    spark, reach, max_window_rows
):
    times = {1: list(range(100)), 2: [5] * 30, 3: [1, 2, 3]}
    df = spark.createDataFrame(
        [(key, time) for key in times for time in times[key]], "key bigint, time bigint"
    )
    windows_df = add_rolling_aggregate(
        df, "key", ["time"], collect_list("time"), reach, "window", max_window_rows
    )
    expected = [
        (key, series[i], series[max(0, i - reach) : i + 1])
        for key, series in times.items()
        for i in range(len(series))
    ]
    assert rows_of(windows_df) == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    ids = random.Random(2).sample(range(-(2**40), 2**40), 3002)
    chain = ids[:2000]
    star = ids[2000:3000]
    pair = ids[3000:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
        tuple(pair[::-1]),
    ]
    labelled_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    components = (
        labelled_df.groupBy("component").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(members for _, members in components) == sorted(
        map(sorted, (chain, star, pair))
    )
    assert all(component in members for component, members in components)
