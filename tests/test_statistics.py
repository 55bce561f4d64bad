"""Tests for monthly bucketing, stored statistics ordering and approximate statistics error bounds."""

import math
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from shelfrank.operators import sketches
from shelfrank.plans import saved_model, statistics
from tests import brute_force, shops
from tests.compare import rows_of

parametrize_shops = pytest.mark.parametrize(
    "shop", ["medium_shop", "awkward_shop", "empty_shop"]
)


def to_year_month(epoch_seconds: int) -> int:
    date = time.gmtime(epoch_seconds)
    return date.tm_year * 100 + date.tm_mon


@parametrize_shops
def test_rater_estimates_are_within_five_percent(spark, shop, request):
    shop_dir = request.getfixturevalue(shop)
    raters = defaultdict(list)
    for user, product, _, epoch_seconds in brute_force.complete(
        shops.read(shop_dir, "ratings")
    ):
        for month in (to_year_month(epoch_seconds), sketches.ALL_MONTHS):
            raters[product, month].append(user)
    expected = sorted(
        (*key, len(users), len(set(users))) for key, users in raters.items()
    )
    estimated = rows_of(statistics.approx_monthly_raters(spark, shop_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )


def test_hot_product_rater_estimate_ignores_duplicates_and_partitioning(spark):
    ratings_df = (
        spark.range(100_000)
        .select("id", lit(1), lit(4.0), lit(0))
        .toDF(*shops.SCHEMAS["ratings"].names)
    )
    baseline, with_duplicates = (
        sketches.estimate_monthly_raters(df).collect()
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(5))
    )
    (estimate,) = {row.approx_raters for row in baseline + with_duplicates}
    assert estimate == pytest.approx(100_000, rel=0.05)


def assert_heavy_hitters(heavy_hitters, ratings):
    counts = Counter(
        (to_year_month(epoch_seconds), product)
        for _, product, _, epoch_seconds in ratings
    )
    totals = Counter(to_year_month(epoch_seconds) for *_, epoch_seconds in ratings)
    assert {key for key, count in counts.items() if count > 0.01 * totals[key[0]]} <= {
        row[:2] for row in heavy_hitters
    }
    for month, product, estimate, month_total in heavy_hitters:
        assert month_total == totals[month]
        assert counts[month, product] >= 0.005 * month_total
        assert abs(estimate - counts[month, product]) <= 0.005 * month_total


@parametrize_shops
def test_hot_product_estimates_are_within_error_bounds(spark, shop, request):
    shop_dir = request.getfixturevalue(shop)
    heavy_hitters = rows_of(statistics.approx_hot_products(spark, shop_dir))
    assert_heavy_hitters(
        heavy_hitters, brute_force.complete(shops.read(shop_dir, "ratings"))
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    products = [1] * 305 + [2] * 145 + list(range(10, 29_000)) + [3] * 305
    ratings = [(1, product, 4.0, 0) for product in products]
    heavy_hitters = rows_of(
        sketches.find_monthly_heavy_hitters(
            spark.createDataFrame(shops.to_arrow("ratings", ratings))
        )
    )
    assert_heavy_hitters(heavy_hitters, ratings)


@parametrize_shops
def test_error_quantiles_are_within_half_percent_rank_error(spark, shop, request):
    shop_dir = request.getfixturevalue(shop)
    errors_by_month = defaultdict(list)
    users, products = (
        brute_force.valid_vectors(shops.read(shop_dir, f"{kind}_factors"))
        for kind in ("user", "product")
    )
    for rating in brute_force.complete(shops.read(shop_dir, "ratings")):
        for error in brute_force.prediction_errors([rating], users, products):
            errors_by_month[to_year_month(rating[3])].append(abs(error))

    quantiles = rows_of(saved_model.approx_error_quantiles(spark, shop_dir))
    assert [row[:2] for row in quantiles] == [
        (month, pct) for month in sorted(errors_by_month) for pct in (50, 90, 99)
    ]
    for month, percentile, count, estimate in quantiles:
        errors = sorted(errors_by_month[month])
        fraction = percentile / 100
        min_rank = max(1, math.floor((fraction - 0.005) * count))
        max_rank = min(count, math.ceil((fraction + 0.005) * count + 1))
        assert count == len(errors)
        assert errors[min_rank - 1] - 1e-9 <= estimate <= errors[max_rank - 1] + 1e-9
