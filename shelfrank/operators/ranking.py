"""Ranking and window operations that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from shelfrank.functions import ColumnOrName
from shelfrank.functions.numbers import long_array_literal
from shelfrank.operators.joins import lookup
from shelfrank.session import truncate_lineage

# Keys with more rows than this are split across tasks to limit skew.
MAX_WINDOW_ROWS = 200_000

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``list_rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("list_rank", row_number).where(col("list_rank") <= k)


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    running_sum_of: str | None = None,
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``.

    Rows are range-partitioned and sorted, then numbered within each partition and offset by the
    row count of the preceding partitions. If ``running_sum_of`` names an integer column, also add
    its ``running_sum`` (including the current row) and ``total_sum``.
    """
    sorted_df = truncate_lineage(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn(
        "_range", shiftright("_slot", _ROW_BITS).cast("int")
    )
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(count("*"), F.sum(running_sum_of or lit(0)))
        .collect()
    )
    partition_count = (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    sizes = [0] * partition_count
    sums = [0] * partition_count
    for partition_id, size, total in partition_stats:
        sizes[partition_id], sums[partition_id] = size, total

    def sum_preceding_partitions(partition_totals: list[int]) -> Column:
        return get(
            long_array_literal(accumulate(partition_totals, initial=0)), "_range"
        )

    new_cols = {
        output_col: sum_preceding_partitions(sizes) + col("_slot") % 2**_ROW_BITS + 1
    }
    if running_sum_of:
        local_sum = F.sum(running_sum_of).over(
            Window.partitionBy("_range").orderBy("_slot")
        )
        new_cols |= {
            "running_sum": sum_preceding_partitions(sums) + local_sum,
            "total_sum": lit(sum(sums)),
        }
    return sorted_df.withColumns(new_cols).drop("_slot", "_range")


def add_rolling_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_expr: Column,
    lookback: int,
    output_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``output_col``: ``agg_expr`` over the current row and the ``lookback`` preceding rows with the same key.

    Hot keys are split into consecutive chunks, each prefixed with a copy of the previous chunk's
    last rows, so the result matches a single window. ``key`` must be a non-null id column.
    """
    hot_keys = truncate_lineage(
        df.groupBy(key).count().where(col("count") > max_window_rows).select(key)
    )
    hot_count = hot_keys.count()
    rolling_agg = agg_expr.over(
        Window.partitionBy(key).orderBy(*order_by).rowsBetween(-lookback, 0)
    )
    if not hot_count:
        return df.withColumn(output_col, rolling_agg)

    regular_df = lookup(df, hot_keys, key, "left_anti", at_most=hot_count)
    regular_df = regular_df.select(df.columns).withColumn(output_col, rolling_agg)
    chunk_size = max(max_window_rows, lookback)
    primary_chunk, last_chunk = (
        floor((col("_place") + offset) / chunk_size) for offset in (0, lookback)
    )
    chunk_window = (
        Window.partitionBy(key, "_piece").orderBy("_place").rowsBetween(-lookback, 0)
    )
    # Break ties by source partition so that otherwise identical rows can still be spread across tasks.
    hot_df = lookup(df, hot_keys, key, "left_semi", at_most=hot_count).withColumn(
        "_source", spark_partition_id()
    )
    return regular_df.union(
        add_global_row_number(hot_df, [key, *order_by, "_source"], "_place")
        .withColumn("_piece", explode(sequence(primary_chunk, last_chunk)))
        .withColumn(output_col, agg_expr.over(chunk_window))
        .where(col("_piece") == primary_chunk)
        .select(regular_df.columns)
    )
