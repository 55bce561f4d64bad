"""Exact top-k and similarity search. Vector tables must have the id as their first column and valid ``features``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    size,
    struct,
    zeroifnull,
)

from shelfrank.defaults import LIST_LENGTH, MIN_SIMILARITY
from shelfrank.functions.numbers import total
from shelfrank.functions.vectors import is_nonzero
from shelfrank.operators.search.scoring import MatchCriterion, count_similar
from shelfrank.operators.search.tiles import (
    BLOCK_SIZE,
    Tile,
    Tiling,
    assign_single_cell,
)

SWEEP_PERCENTS = (30, 40, 50, 60, 70, 80, 90)


def top_predictions(
    queries: DataFrame,
    items: DataFrame,
    length: int = LIST_LENGTH,
    excluded: DataFrame | None = None,
    *,
    round_ties: bool = True,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return, for each query, the ``length`` items with the highest positive dot product.

    ``excluded`` holds distinct (query id, item id) pairs, which are removed before the limit is applied.
    """
    id_cols = queries.columns[0], items.columns[0]
    if excluded is not None:
        excluded = excluded.select(lit(0), *id_cols).toDF("cell", "id", "item_id")
    queries = _with_limit(assign_single_cell(drop_zero_vectors(queries)), length)
    items = assign_single_cell(items)
    criterion = MatchCriterion(
        cosine=False, above=0.0, limit=length, round_ties=round_ties
    )
    tiling = Tiling.for_top_lists(queries, items, block_size, likeliest_first=True)
    return tiling.top_lists(queries, items, criterion, id_cols, excluded)


def find_similar_products(
    products: DataFrame,
    threshold: float = MIN_SIMILARITY,
    length: int | None = None,
    *,
    only_for: DataFrame | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each product's cleaned list of other products with cosine similarity above ``threshold``.

    If ``only_for`` is given, only those products are used as queries.
    """
    items = assign_single_cell(drop_zero_vectors(products))
    queries = (
        items if only_for is None else assign_single_cell(drop_zero_vectors(only_for))
    )
    criterion = MatchCriterion(cosine=True, above=threshold, limit=length)
    id_cols = ("product_id", "product_id")
    if length is not None:
        queries = _with_limit(queries, length)
        return Tiling.for_top_lists(queries, items, block_size).top_lists(
            queries, items, criterion, id_cols
        )
    tiling = Tiling.measure(queries, items, block_size=block_size, whole_lists=True)
    return tiling.match_lists(queries, items, criterion, id_cols)


def find_neighbors_to_depth(
    products: DataFrame,
    depths: DataFrame,
    threshold: float = MIN_SIMILARITY,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """For each (product_id, depth), return the first ``depth`` entries of its ``find_similar_products`` list."""
    products = drop_zero_vectors(products)
    limit = greatest("depth", lit(1)).cast("bigint")
    queries = products.join(depths, "product_id").select(
        lit(0), "product_id", "features", limit
    )
    queries = queries.toDF("cell", "id", "features", "limit")
    items = assign_single_cell(products)
    tiling = Tiling.for_top_lists(queries, items, block_size)
    lists = tiling.top_lists(
        queries,
        items,
        MatchCriterion(cosine=True, above=threshold),
        ("product_id", "product_id"),
    )
    top_neighbors = F.slice(
        "recommends", 1, least("depth", size("recommends")).cast("int")
    )
    return lists.join(depths, "product_id").select(
        "product_id", top_neighbors.alias("recommends")
    )


def sweep_thresholds(
    products: DataFrame,
    percents: Sequence[int] = SWEEP_PERCENTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the size of the similarity table at each threshold. Tiles emit counts without materializing pairs."""
    percents = sorted(set(percents))
    length_cols = [f"length{i}" for i in range(len(percents))]

    def count_neighbors(tile: Tile) -> Iterator[pa.RecordBatch]:
        counts = count_similar(
            tile.queries, tile.items, [percent / 100 for percent in percents]
        )
        yield pa.record_batch(
            [np.append(tile.queries.ids, tile.items.ids), *counts.T],
            names=["id", *length_cols],
        )

    def summarize_threshold(percent: int, column: str) -> Column:
        return struct(
            lit(percent),
            total(column),
            count(nullifzero(column)),
            zeroifnull(F.max(column)),
        )

    vectors = assign_single_cell(drop_zero_vectors(products))
    tiling = Tiling.measure(vectors, vectors, block_size=block_size)
    return (
        tiling.apply(
            vectors,
            vectors,
            count_neighbors,
            ", ".join(f"{column} bigint" for column in ["id", *length_cols]),
        )
        .groupBy("id")
        .sum(*length_cols)
        .toDF("id", *length_cols)
        .agg(array(*map(summarize_threshold, percents, length_cols)).alias("summaries"))
        .select(
            inline("summaries").alias(
                "threshold_pct", "pair_count", "covered_products", "longest_list"
            )
        )
    )


def drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    """Drop all-zero vectors, which have undefined cosine similarity and no positive dot product."""
    return vectors.where(is_nonzero("features"))


def _with_limit(queries: DataFrame, length: int) -> DataFrame:
    return queries.withColumn("limit", lit(length).cast("bigint")).where(
        col("limit") > 0
    )
