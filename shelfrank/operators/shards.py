"""Cogroup sharded fact rows with the wide lookup rows they reference, such as vectors or lists.

A join would duplicate a lookup row for every matching fact, and the next shuffle would move every copy.
Cogrouping sends it only once to each shard that needs it.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.functions.numbers import total
from shelfrank.operators.joins import lookup
from shelfrank.session import create_small_df, count_task_slots

SHARD_COLUMN = "_shard"

# Target size of each salt bucket of a hot key, as a fraction of the shard size.
_PART_SHARE = 0.25

# Below this many facts per shard, the overhead of an extra task outweighs the gain.
_MIN_SIZE = 2_000

# Maximum ratio of a shard's fact count to its lookup row capacity when facts share lookup rows.
_MAX_SHARING = 4


@dataclass(frozen=True)
class Shards:
    """Sharded ``facts``, with a shard id from 0 to ``count - 1`` in ``SHARD_COLUMN``."""

    facts: DataFrame
    count: int

    @classmethod
    def deal(
        cls,
        facts: DataFrame,
        key: str,
        shard_size: int,
        spread_by: Sequence[str],
        shared: str | None = None,
    ) -> Self:
        """Hash-partition facts by ``key`` into shards of up to about ``shard_size`` rows, salting hot keys.

        If each fact needs only the lookup rows for its key and its ``shared`` id, a shard can hold more
        facts, as long as they reference at most ``shard_size`` lookup rows in total.
        """
        key_hash = xxhash64(key)
        bucket_size = shard_size * _PART_SHARE
        hot_key_buckets = when(
            col("count") > bucket_size,
            struct("_home", ceil(col("count") / bucket_size)),
        )
        counts_by_key = facts.groupBy(key_hash.alias("_home")).count()
        fact_count, key_count, hot_key_rows = counts_by_key.agg(
            total("count"), F.count("*"), collect_list(hot_key_buckets)
        ).first()
        shard_count = max(
            math.ceil(fact_count / shard_size),
            min(count_task_slots(facts.sparkSession), fact_count // _MIN_SIZE + 1),
        )
        if shared:
            shard_count = min(
                shard_count,
                estimate_shard_count(
                    fact_count,
                    shard_size,
                    facts.groupBy(shared).count().drop(shared),
                    key_count,
                ),
            )

        facts_to_shard, salt = facts, lit(0)
        if hot_key_rows:
            hot_keys = create_small_df(
                facts.sparkSession,
                list(map(tuple, hot_key_rows)),
                "_home bigint, _parts bigint",
            )
            facts_to_shard = lookup(
                facts.withColumn("_home", key_hash),
                hot_keys,
                "_home",
                "left",
                at_most=len(hot_key_rows),
            )
            salt = zeroifnull(pmod(F.hash(*spread_by), "_parts"))
        shard_id = (pmod(key_hash, lit(shard_count)) + salt) % shard_count
        return cls(
            facts_to_shard.select(
                *facts.columns, shard_id.cast("int").alias(SHARD_COLUMN)
            ),
            shard_count,
        )

    @classmethod
    def single(cls, facts: DataFrame) -> Self:
        """Assign all facts to one shard. Use only when they are known to fit."""
        return cls(facts.withColumn(SHARD_COLUMN, lit(0)), 1)

    def apply(
        self,
        lookup_rows: DataFrame,
        function: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
        schema: StructType,
    ) -> DataFrame:
        """Call ``function`` on each shard's facts and its ``lookup_rows``, which must also have ``SHARD_COLUMN``."""
        arrow_schema = to_arrow_schema(schema)

        def process_shard(facts: pa.Table, shard_lookup_rows: pa.Table) -> pa.Table:
            batches = (
                function(facts.drop_columns(SHARD_COLUMN), shard_lookup_rows)
                if facts.num_rows
                else ()
            )
            return pa.Table.from_batches(
                [batch.cast(arrow_schema) for batch in batches], arrow_schema
            )

        facts = self.facts.repartitionById(self.count, SHARD_COLUMN).groupBy(
            SHARD_COLUMN
        )
        lookup_rows = lookup_rows.toDF(
            *(
                "_reader" if name == SHARD_COLUMN else name
                for name in lookup_rows.columns
            )
        )
        return facts.cogroup(
            lookup_rows.repartitionById(self.count, "_reader").groupBy("_reader")
        ).applyInArrow(process_shard, schema)


def estimate_shard_count(
    fact_count: int,
    capacity: int,
    reference_counts: DataFrame,
    unshared_row_count: int = 0,
) -> int:
    """Estimate the fewest shards, as a multiple of the task slots, that each need at most ``capacity`` lookup rows.

    ``reference_counts`` holds the ``count`` of facts referencing each lookup row across all shards. Rows that
    differ in its other columns are never needed together. ``unshared_row_count`` is the number of additional
    lookup rows that are each needed by only one shard.
    """
    slots = count_task_slots(reference_counts.sparkSession)
    if fact_count <= capacity * slots:
        return slots
    group_columns = reference_counts.drop("count").columns
    bins = reference_counts.groupBy(*group_columns, floor(4 * log2("count"))).agg(
        array(F.count("*"), avg("count")).alias("bar")
    )
    histograms = [
        np.reshape(row[-1], (-1, 2)).T
        for row in bins.groupBy(group_columns).agg(collect_list("bar")).collect()
    ]

    def estimate_lookup_rows(shard_count: int) -> float:
        return unshared_row_count / shard_count + max(
            row_counts @ (1 - (1 - 1 / shard_count) ** avg_refs)
            for row_counts, avg_refs in histograms
        )

    shard_count = slots * math.ceil(fact_count / (_MAX_SHARING * capacity * slots))
    while (
        shard_count * capacity < fact_count
        and estimate_lookup_rows(shard_count) > capacity
    ):
        shard_count += slots
    return shard_count
