"""Streaming jobs that ingest, deduplicate and store ratings."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from shelfrank import schemas
from shelfrank.defaults import RECENT_COUNT
from shelfrank.jobs.deliveries import init_latest_ratings
from shelfrank.operators.changes import detect_rating_changes
from shelfrank.operators.ratings import (
    RATING_COLUMNS,
    complete,
    merge_recent_ratings,
    recents,
)
from shelfrank.session import run_in_parallel
from shelfrank.sources.lookups import Input, as_of_now
from shelfrank.sources.messages import filter_valid_ratings
from shelfrank.sources.tables import Warehouse
from shelfrank.streaming.job import Batch, MicroBatchJob, StreamJob


class Ingest(MicroBatchJob):
    """Append every message exactly once, either to the streamed ratings or to the rejected messages."""

    name = "ingest"

    def process(self, batch: Batch) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.warehouse.log(schemas.STREAMED_RATINGS).append(
                batch.ratings, batch.label
            ),
            lambda: self.set_aside_malformed(batch),
        )

    def result(self) -> DataFrame:
        return self.warehouse.log(schemas.STREAMED_RATINGS).read()


class DistinctRatings(StreamJob):
    """Deduplicate and append ratings, no matter how often or how late duplicates arrive.

    A watermark can't guarantee this, so Spark's state store retains every rating. Sessions from
    ``build_session`` keep that state off-heap in RocksDB.
    """

    name = "distinct_ratings"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._path = f"{warehouse.root}/{self.name}"

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        # The state store compares keys as bytes, so add 0 to normalize a score of -0.0 to 0.0.
        ratings = (
            filter_valid_ratings(messages_df)
            .select(RATING_COLUMNS)
            .withColumn("score", col("score") + 0)
        )
        batch_deduped_df = ratings.mapInArrow(_deduplicate_per_batch, schemas.RATING)
        return (
            batch_deduped_df.dropDuplicates()
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(schemas.RATING).parquet(self._path)


class LatestRatings(MicroBatchJob):
    """Maintain the latest rating per user and product for the next training run."""

    name = "latest_ratings"

    def __init__(self, warehouse: Warehouse, ratings: Input):
        super().__init__(warehouse)
        self._ratings = ratings
        self._table = self.warehouse.keyed(schemas.LATEST_RATINGS)

    def prepare(self) -> None:
        init_latest_ratings(self.warehouse, as_of_now(self._ratings))

    def process(self, batch: Batch) -> None:
        changes_df = detect_rating_changes(
            batch.ratings, batch.for_its_users(self._table)
        )
        self._table.upsert(changes_df.withColumn("from_stream", lit(True)), batch.label)

    def result(self) -> DataFrame:
        return self._table.read()


class RecentRatings(MicroBatchJob):
    """Maintain each user's most recent ratings by event time, so that late arrivals are ordered correctly."""

    name = "recent_ratings"
    recents_table = schemas.RECENTS

    def __init__(
        self, warehouse: Warehouse, ratings: Input, recent_count: int = RECENT_COUNT
    ):
        super().__init__(warehouse)
        self._ratings = ratings
        self._count = recent_count
        self._recents = self.warehouse.keyed(self.recents_table)

    def prepare(self) -> None:
        self._recents.start_from(
            recents(complete(as_of_now(self._ratings)), self._count)
        )

    def process(self, batch: Batch) -> None:
        incoming_df = recents(batch.ratings, self._count)
        existing_df = batch.for_its_users(self._recents)
        self._recents.upsert(
            merge_recent_ratings(incoming_df, existing_df, self._count), batch.label
        )

    def result(self) -> DataFrame:
        return self._recents.read()


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, since streaming ``dropDuplicates`` has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()
