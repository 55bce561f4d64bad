"""Tests that every query with an exact result returns the same rows as its reference SQL."""

import pytest

from shelfrank.plans.registry import get_named_queries
from tests.compare import assert_same_rows, run_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}
parametrize_queries = pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)


def check(spark, query, data_dir):
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(data_dir, get_reference_sql(query))
    )


@parametrize_queries
def test_matches_sql_on_sample_data(spark, query, sample_shop):
    check(spark, query, sample_shop)


@parametrize_queries
def test_matches_sql_on_edge_case_data_with_large_input_plan(
    spark, query, awkward_shop, as_if_large, set_conf
):
    set_conf({"spark.sql.session.timeZone": "America/Los_Angeles"})
    check(spark, query, awkward_shop)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, query, empty_shop):
    check(spark, query, empty_shop)
