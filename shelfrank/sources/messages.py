"""Kafka and file sources for the rating stream, with columns (message_id, received_at, payload, sent_at).

Messages are ordered by ``sent_at``, then by id (see ``turn``). File source ids increase in arrival order, so
their ``sent_at`` is always 0. Kafka ids don't, so those messages are ordered by timestamp, partition and offset.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    shiftleft,
    struct,
    unix_micros,
    zeroifnull,
)

from shelfrank import schemas
from shelfrank.defaults import TOPIC
from shelfrank.sources.layouts import RATING_MESSAGE

_OFFSET_BITS = 47


@dataclass(frozen=True)
class MessageFolder:
    """A streaming source that watches a directory for message files. The first run reads all existing files."""

    path: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.MESSAGE).format(self.file_format)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files that are a week older than the newest one it has seen.
        return (
            reader.option("maxFileAge", "36500d")
            .load(self.path)
            .withColumn("sent_at", lit(0).cast("bigint"))
        )


@dataclass(frozen=True)
class MessageTopic:
    """A Kafka streaming source. The first run starts at the latest offsets; a restart resumes from the checkpoint.

    ``consumer`` holds additional Kafka settings, such as ``group.id`` or ``security.protocol``. They may
    include credentials, so they are omitted from the repr. Spark's Kafka connector must be on the classpath.
    """

    servers: str
    topic: str = TOPIC
    messages_per_batch: int | None = None
    consumer: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options | {
            f"kafka.{key.removeprefix('kafka.')}": value
            for key, value in self.consumer.items()
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


MessageSource = MessageFolder | MessageTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with ids that are unique per topic and increasing within a partition."""
    return records_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        zeroifnull(unix_micros("timestamp")).alias("sent_at"),
    )


def turn() -> Column:
    """Return the sort key for messages."""
    return struct("sent_at", "message_id").alias("turn")


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into rating columns, setting ``reason`` if it is malformed."""
    return RATING_MESSAGE.parse(messages_df, "payload")


def filter_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the valid ratings from parsed messages, with their message ids and timestamps."""
    metadata_cols = [
        name
        for name in ("message_id", "received_at", "sent_at")
        if name in parsed_df.columns
    ]
    return parsed_df.where(isnull("reason")).select(
        *metadata_cols, *RATING_MESSAGE.columns
    )
