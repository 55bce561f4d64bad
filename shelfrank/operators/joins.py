"""Skew-tolerant joins for data in which one user or product accounts for a large share of the rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, isnotnull, shiftleft, zeroifnull

from shelfrank.functions.numbers import isin_ids
from shelfrank.session import truncate_lineage

# Maximum number of ids to inline in a filter, and to broadcast (about 64 MB), respectively.
MAX_FILTER_IDS = 20_000
MAX_BROADCAST_IDS = 2_000_000


def lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
    hot_ids: bool = True,
) -> DataFrame:
    """Join ``facts``, which may have skewed keys, with ``lookup_df``, which must not.

    ``at_most`` is a known upper bound on the row count of a narrow lookup table, which is broadcast
    if the bound is within the limit. Otherwise adaptive query execution measures both sides, and either
    broadcasts ``lookup_df`` or splits the skewed partitions of ``facts``; see ``session.configure``.
    With ``hot_ids=False`` no splitting is needed, so inputs already partitioned by the join key are not reshuffled.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if at_most is not None and at_most <= MAX_BROADCAST_IDS:
        return facts.join(broadcast(lookup_df), join_keys, how)
    return facts.join(
        _with_unknown_partitioning(lookup_df, join_keys[0]) if hot_ids else lookup_df,
        join_keys,
        how,
    )


def _with_unknown_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Drop null keys and wrap ``key`` in a no-op expression that hides the existing partitioning from Spark.

    Spark splits a skewed join only if both sides come straight from a shuffle, which an aggregate on
    the join key does not. The new key is non-nullable, so Spark infers no filter from it that would
    prevent the rest of the query from reusing the upstream stages.
    """
    return df.where(isnotnull(key)).withColumn(key, zeroifnull(shiftleft(key, 0)))


class IdSet:
    """The ids in a one-column DataFrame, such as a micro-batch's users. ``at_most`` bounds its row count, if known."""

    def __init__(self, ids: DataFrame, at_most: int | None = None):
        self._ids = ids
        self._at_most = math.inf if at_most is None else at_most

    @cached_property
    def listed(self) -> set[int] | None:
        """The distinct non-null ids collected to the driver, or None if there are too many for a filter."""
        ids = (
            self._ids
            if self._at_most <= MAX_FILTER_IDS
            else self._ids.distinct().limit(MAX_FILTER_IDS + 1)
        )
        collected_ids = set(ids.toArrow().column(0).to_pylist())
        return collected_ids - {None} if len(collected_ids) <= MAX_FILTER_IDS else None

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Filter a large table to the rows whose ``column`` value is in this set.

        Small sets become a pushed-down filter, which lets the scan skip non-matching row groups.
        Larger sets are broadcast to avoid shuffling ``df``. The largest fall back to a regular semi join.
        """
        if self.listed is not None:
            return df.where(isin_ids(column, self.listed))
        return lookup(
            df,
            self._distinct.toDF(column),
            column,
            "left_semi",
            at_most=self._distinct_at_most,
        )

    @cached_property
    def _distinct(self) -> DataFrame:
        return truncate_lineage(self._ids.distinct())

    @cached_property
    def _distinct_at_most(self) -> int:
        return (
            self._at_most
            if self._at_most <= MAX_BROADCAST_IDS
            else self._distinct.count()
        )
