"""Tests for plain Parquet tables, append-only logs and keyed tables."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, upper, when

from shelfrank import schemas
from shelfrank.operators.joins import IdSet
from shelfrank.schemas import TableSpec
from shelfrank.sources import keyed
from shelfrank.sources.files import Folder
from shelfrank.sources.keyed import KeyedTable
from tests.compare import rows_of

UNKEYED_SPEC = TableSpec("plain", "id bigint, value string")
KEYED_SPEC = TableSpec("keyed", "id bigint, value string", key=("id",))


@pytest.fixture
def rows(spark):
    """Return a factory for DataFrames with a range of ids and a constant value."""
    return lambda value, *range_args: spark.range(
        *range_args, numPartitions=2
    ).withColumn("value", lit(value))


def simulate_failed_write(write, make_df):
    """Call ``write`` with a DataFrame that raises on its last row, and assert that it fails."""
    failing_df = make_df("new", 4).withColumn(
        "value", when(col("id") < 3, "new").otherwise(raise_error("stop"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(failing_df)


def test_overwritten_table_is_plain_parquet_directory(spark, warehouse, rows):
    warehouse.store(UNKEYED_SPEC, rows("old", 5))
    warehouse.store(UNKEYED_SPEC, rows("new", 2))
    assert rows_of(spark.read.parquet(f"{warehouse.root}/plain")) == [
        (0, "new"),
        (1, "new"),
    ]


def test_small_id_filter_is_pushed_down_to_scan(spark, warehouse, capsys):
    stored_df = warehouse.store(
        schemas.RATINGS,
        spark.createDataFrame([(1, 2, 4.0, 0), (5, 2, 4.0, 0)], schemas.RATING),
    )
    filtered_df = (
        IdSet(spark.range(3), at_most=3)
        .narrow(stored_df, "user_id")
        .select("product_id")
    )
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [In(user_id, [0,1,2])]" in plan
    assert "ReadSchema: struct<user_id:bigint,product_id:bigint>" in plan
    assert rows_of(filtered_df) == [(2,)]


def test_partially_written_table_is_unreadable_until_rewritten(warehouse, rows):
    simulate_failed_write(warehouse.table(UNKEYED_SPEC).replace, rows)
    with pytest.raises(FileNotFoundError):
        warehouse.read(UNKEYED_SPEC)
    assert warehouse.store(UNKEYED_SPEC, rows("new", 4)).count() == 4


def test_log_append_is_atomic_and_idempotent(warehouse, rows):
    log = warehouse.log(UNKEYED_SPEC)
    assert rows_of(log.read()) == []
    log.append(rows("a", 1), "first")
    simulate_failed_write(lambda batch_df: log.append(batch_df, "second"), rows)
    assert rows_of(log.read()) == [(0, "a")]
    for _ in range(2):
        log.append(rows("b", 1), "second")
    assert rows_of(log.read()) == [(0, "a"), (0, "b")]


def test_upsert_replaces_rows_by_key_and_is_idempotent(warehouse, rows):
    table = warehouse.keyed(KEYED_SPEC)
    table.replace(rows("base", 3))
    table.upsert(rows("first", 1, 4), "one")
    table.upsert(rows("second", 2, 3), "two")
    table.upsert(rows("again", 1, 4), "one")
    assert rows_of(table.read()) == [
        (0, "base"),
        (1, "first"),
        (2, "second"),
        (3, "first"),
    ]


def test_failed_write_leaves_keyed_table_unchanged(warehouse, rows):
    table = warehouse.keyed(KEYED_SPEC)
    table.replace(rows("old", 2))
    simulate_failed_write(table.replace, rows)
    simulate_failed_write(lambda batch_df: table.upsert(batch_df, "one"), rows)
    assert rows_of(table.read()) == [(0, "old"), (1, "old")]
    assert not table.has("one")


def test_concurrent_write_fails_without_data_loss(spark, warehouse, rows, monkeypatch):
    table = warehouse.keyed(KEYED_SPEC)

    def write_after_concurrent_upsert(*args):
        monkeypatch.undo()
        KeyedTable(spark, table.path, KEYED_SPEC).upsert(rows("quick", 1))
        keyed.write_folder(*args)

    monkeypatch.setattr(keyed, "write_folder", write_after_concurrent_upsert)
    with pytest.raises(keyed.ConcurrentWriteError):
        table.upsert(rows("slow", 1))
    assert rows_of(table.read()) == [(0, "quick")]


def test_concurrent_write_between_conflict_check_and_commit_loses_no_data(
    spark, warehouse, rows, monkeypatch
):
    table = warehouse.keyed(KEYED_SPEC)

    def claim_after_concurrent_upsert(*args):
        monkeypatch.undo()
        KeyedTable(spark, table.path, KEYED_SPEC).upsert(rows("quick", 1), "quick")
        return Folder.claim(*args)

    monkeypatch.setattr(Folder, "claim", claim_after_concurrent_upsert)
    with pytest.raises(keyed.ConcurrentWriteError):
        table.upsert(rows("slow", 1, 2), "slow")
    assert not table.has("slow")
    table.upsert(rows("slow", 1, 2), "slow")
    assert rows_of(table.read()) == [(0, "quick"), (1, "slow")]


def test_readers_have_snapshot_isolation(warehouse, rows):
    before_df = warehouse.store(KEYED_SPEC, rows("old", 1))
    after_df = warehouse.store(
        KEYED_SPEC, before_df.withColumn("value", upper("value"))
    )
    assert (rows_of(before_df), rows_of(after_df)) == ([(0, "old")], [(0, "OLD")])


def test_labels_are_preserved_by_compact_and_cleared_by_replace(spark, warehouse, rows):
    table = warehouse.keyed(KEYED_SPEC)
    table.replace(rows("base", 2))
    table.upsert(rows("new", 1, 3), "one")
    original_folders = table.folders()
    table.compact()
    assert table.has("one")
    assert table.superseded_folders() == original_folders
    assert rows_of(spark.read.parquet(*table.folders())) == [
        (0, "base"),
        (1, "new"),
        (2, "new"),
    ]
    table.replace(rows("base", 2))
    assert not table.has("one")


def test_repeated_upserts_are_compacted_and_only_own_writes_expire(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "MERGED_AT_ONCE", 2)
    previous_writer = KeyedTable(spark, str(tmp_path), KEYED_SPEC)
    previous_writer.replace(rows("base", 20))
    previous_writer.upsert(rows("earlier", 19, 20))
    existing_folders = previous_writer.folders()

    table = KeyedTable(spark, str(tmp_path), KEYED_SPEC, retention_seconds=0)
    expected = dict(rows_of(previous_writer.read()))
    for batch_id in range(12):
        table.upsert(rows(str(batch_id), batch_id, batch_id + 3), f"batch{batch_id}")
        table.expire_own_writes()
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), str(batch_id))

    assert dict(rows_of(table.read())) == expected
    assert table.has("batch11")
    assert len(table.folders()) <= 5
    assert set(map(str, tmp_path.glob("0*"))) == {*table.folders(), *existing_folders}


@pytest.mark.parametrize("label", ["", "../elsewhere", "a b", "_replaced"])
def test_rejects_path_unsafe_labels(warehouse, rows, label):
    for write in (
        warehouse.keyed(KEYED_SPEC).upsert,
        warehouse.log(UNKEYED_SPEC).append,
    ):
        with pytest.raises(ValueError, match="label"):
            write(rows("x", 1), label)
    assert not Path(warehouse.root).exists()
