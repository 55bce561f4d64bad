"""Tests for the initial load and incremental deliveries. User passwords are synthetic."""

import pytest

from shelfrank import schemas
from shelfrank.jobs import deliveries
from tests.compare import rows_of

JUNE, JULY = 1654041600, 1656633600


@pytest.fixture
def lines(spark):
    return lambda *texts: spark.createDataFrame(list(enumerate(texts, 1)), schemas.LINE)


def test_merge_ratings_keeps_latest_and_is_idempotent(spark, warehouse, lines):
    existing_ratings = spark.createDataFrame(
        [(1, 1, 2.0, 50), (1, 2, 2.0, 50)], schemas.RATING
    )
    deliveries.init_latest_ratings(warehouse, existing_ratings)
    incoming_lines = lines("1 1 5 49", "1 2 3 50", "1 3 1 1", "malformed")
    expected = [
        (1, 1, 2.0, 50, "unchanged"),
        (1, 2, 3.0, 50, "updated"),
        (1, 3, 1.0, 1, "inserted"),
    ]
    assert (
        rows_of(deliveries.merge_ratings(warehouse, incoming_lines, "monday"))
        == expected
    )
    for delivery_name in ("monday", "sent-again"):
        merged = deliveries.merge_ratings(warehouse, incoming_lines, delivery_name)
        assert {row.change_kind for row in merged.collect()} == {"unchanged"}
    assert rows_of(warehouse.read(schemas.LATEST_RATINGS)) == [
        (*row[:4], False) for row in expected
    ]
    rejected = warehouse.log(schemas.REJECTED_DELIVERY_LINES).read()
    assert rows_of(rejected.select("delivery", "line_id")) == [
        ("monday", 4),
        ("sent-again", 4),
    ]


def test_replayed_product_delivery_does_not_overwrite_newer_data(
    spark, warehouse, lines
):
    existing_products = spark.createDataFrame(
        [(1, "Cup", None, ""), (2, "Pot", "", "")], schemas.PRODUCT
    )
    deliveries.init_catalogue(warehouse, existing_products)
    for delivery_name, product_name in (
        ("monday", "Mug"),
        ("tuesday", "Beaker"),
        ("monday", "Mug"),
    ):
        deliveries.merge_products(
            warehouse, lines(f"1^{product_name}^^Home^^^^a.png"), delivery_name
        )
    assert rows_of(deliveries.read_current_products(warehouse)) == [
        (1, "Beaker", "a.png", "Home"),
        (2, "Pot", "", ""),
    ]
