"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

import datetime
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfrank import schemas
from shelfrank.plans import streams
from shelfrank.plans.registry import get_named_queries
from shelfrank.sources import files
from shelfrank.sources.keyed import KeyedTable
from shelfrank.sources.messages import MessageFolder, from_kafka_records
from shelfrank.sources.tables import Warehouse
from shelfrank.streaming.ratings import Ingest
from tests import shops
from tests.compare import assert_same_rows, rows_of, run_sql, get_reference_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if query.__module__ == streams.__name__
}


@pytest.fixture
def live_shop(awkward_shop, tmp_path, monkeypatch) -> Path:
    """Return the ``awkward_shop`` dataset with no messages yet. Query runs share a warehouse so they can resume."""
    monkeypatch.setattr(
        Warehouse,
        "scratch",
        lambda spark: Warehouse(spark, str(tmp_path / "warehouse")),
    )
    (tmp_path / "rating_messages.parquet").mkdir()
    for name in shops.SCHEMAS.keys() - {"rating_messages"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_shop}/{name}.parquet")
    return tmp_path


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_message_file(input_dir: Path, messages: list[tuple]) -> None:
    """Write messages to a temporary file, then rename it so a running stream never reads a partial file."""
    pq.write_table(shops.to_arrow("rating_messages", messages), input_dir / "_arriving")
    (input_dir / "_arriving").rename(input_dir / f"{messages[0][0]}.parquet")


def make_message(message_id: int, payload: str | None) -> tuple:
    return (
        message_id,
        datetime.datetime.fromtimestamp(message_id, datetime.UTC),
        payload,
    )


def stop(*_):
    raise InterruptedError("stopped by the test")


@pytest.mark.parametrize("name", QUERIES)
def test_results_are_unaffected_by_batching_restarts_and_replay(
    spark, awkward_shop, live_shop, monkeypatch, name
):
    query = QUERIES[name]
    input_dir = live_shop / "rating_messages.parquet"
    messages = shops.read(awkward_shop, "rating_messages")
    first_batch = messages[:130]
    second_batch = messages[130:]
    if query is not streams.stream_event_recommendations:
        # Only the per-message log depends on arrival order, so the other queries get out-of-order messages.
        first_batch = messages[::2]
        second_batch = messages[1::2]

    write_message_file(input_dir, first_batch)
    query(spark, str(live_shop))
    write_message_file(input_dir, second_batch)
    if query is not streams.stream_drop_redeliveries:
        # Fail the micro-batch after all its writes, but before Spark commits it to the checkpoint.
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "expire_own_writes", stop)
            query(spark, str(live_shop))
    assert_same_rows(
        query(spark, str(live_shop)).toArrow(),
        run_sql(awkward_shop, get_reference_sql(query)),
    )


@pytest.mark.parametrize(
    ("query", "last_table"),
    [
        (streams.stream_static_statistics, schemas.AVERAGE_SCORES),
        (streams.stream_hourly_hot_products, schemas.HOURLY_HOT_PRODUCTS),
        (streams.stream_stateful_recommendations, schemas.STATEFUL_LISTS),
        (streams.stream_event_recommendations, schemas.RECENT_MESSAGES),
    ],
)
def test_recovers_from_failure_between_table_writes(
    spark, awkward_shop, live_shop, monkeypatch, query, last_table
):
    original_upsert = KeyedTable.upsert

    def upsert_or_fail(table, *args):
        (stop if table.spec == last_table else original_upsert)(table, *args)

    write_message_file(
        live_shop / "rating_messages.parquet",
        shops.read(awkward_shop, "rating_messages"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_or_fail)
        query(spark, str(live_shop))
    assert_same_rows(
        query(spark, str(live_shop)).toArrow(),
        run_sql(awkward_shop, get_reference_sql(query)),
    )


def test_every_message_is_ingested_or_rejected(warehouse, inbox):
    for batch in (
        [make_message(1, "1|2|4|9"), make_message(2, None)],
        [make_message(3, "1|2|four|9")],
        [make_message(4, "1|2|4|9")],
    ):
        write_message_file(inbox, batch)
    job = Ingest(warehouse)
    assert rows_of(job.catch_up(MessageFolder(str(inbox), files_per_batch=1))) == [
        (1, 1, 2, 4.0, 9),
        (4, 1, 2, 4.0, 9),
    ]
    assert rows_of(job.rejected_messages().select("message_id", "reason")) == [
        (2, "too_few_fields"),
        (3, "bad_score"),
    ]


def test_aqe_skew_join_is_enabled_within_micro_batch(warehouse, inbox, monkeypatch):
    batch_confs = []
    monkeypatch.setattr(
        Ingest,
        "process",
        lambda _, batch: batch_confs.append(batch.ratings.sparkSession.conf),
    )
    write_message_file(inbox, [make_message(1, "1|2|4|9")])
    Ingest(warehouse).catch_up(MessageFolder(str(inbox)))
    assert {
        batch_confs[0].get(f"spark.sql.adaptive.{name}")
        for name in ("enabled", "forceOptimizeSkewedJoin")
    } == {"true"}


@dataclass
class FakeKafkaTopic:
    """A fake Kafka topic backed by Parquet files of synthetic records."""

    path: str
    schema = "value string, partition int, offset bigint, timestamp timestamp"

    def send(self, spark, payload: str, partition: int, offset: int, day: int) -> None:
        record = (
            payload,
            partition,
            offset,
            datetime.datetime(2024, 1, day, tzinfo=datetime.UTC),
        )
        spark.createDataFrame([record], self.schema).write.parquet(
            self.path, mode="append"
        )

    def stream(self, spark):
        return from_kafka_records(
            spark.readStream.schema(self.schema).parquet(self.path)
        )
