"""Corpus table readers and DataFrame helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from shelfrank.operators.joins import MAX_BROADCAST_IDS
from shelfrank.session import (
    rebind_to_session,
    create_isolated_session,
    set_default,
    count_task_slots,
    new_temp_path,
    with_shuffle_cleanup,
)
from shelfrank.sources.files import Folder

# Deterministic row key. Generated row numbers could change when a task is retried.
ROW_KEY = ("doc_id", "text_key")

# Small row groups bound memory use: Spark decodes thousands of rows at a time, but never more than one row group.
LONG_VALUE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

# Spark's default batch sizes assume short values. Full documents would use hundreds of MB per task.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(folder, name))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if the files are too small to give every core a split."""
    docs = read_table(spark, folder, "documents")
    task_slots = count_task_slots(spark)
    is_small = (
        Folder(spark, _path(folder, "documents")).size() < task_slots * _MIN_SPLIT_BYTES
    )
    return docs.repartition(task_slots) if is_small else docs


def sanitise_text(column: str = "text") -> Column:
    """Return the column as ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a bigint, the sanitised ``text`` and any extra columns, using small batches."""
    return with_small_batches(
        docs.select(
            col("doc_id").cast("bigint").alias("doc_id"), sanitise_text(), *extra_cols
        )
    )


def with_small_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session that reads rows and passes them to Python in batches of a few MB."""
    if all(df.sparkSession.conf.get(key, None) for key in _SMALL_BATCH_CONF):
        return df
    isolated_session = create_isolated_session(df.sparkSession)
    for key, value in _SMALL_BATCH_CONF.items():
        set_default(isolated_session, key, value)
    return rebind_to_session(isolated_session, df)


def text_key() -> Column:
    return xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("text_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def replicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def join_on_row_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on ``ROW_KEY`` using null-safe equality."""
    right = right.withColumnsRenamed({column: f"other_{column}" for column in ROW_KEY})
    join_condition = [
        col(column).eqNullSafe(col(f"other_{column}")) for column in ROW_KEY
    ]
    return left.join(right, join_condition, how).drop(
        *(f"other_{column}" for column in ROW_KEY)
    )


def exclude_by_row_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose ``ROW_KEY`` is not in ``excluded_keys``, preserving all columns."""
    return _filter_by_key(docs, excluded_keys, "left_anti")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deterministically select one document for each ``ROW_KEY`` in ``keys``, preserving all columns."""
    row = struct(*(col(f"`{name}`") for name in docs.columns))
    selected_row = min_by(row, xxhash64(to_json(row))).alias("row")
    return (
        _filter_by_key(docs, keys, "left_semi")
        .groupBy("doc_id", text_key())
        .agg(selected_row)
        .select("row.*")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a temporary Parquet table in shared storage, so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning, and upstream shuffle files are removed
    immediately. The table is deleted when the application exits.
    """
    df = with_small_batches(df)
    spark = df.sparkSession
    path = new_temp_path(spark)
    with_shuffle_cleanup(df).write.options(**LONG_VALUE_OPTIONS).parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path)


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = stored(keys.select(*ROW_KEY))
    doc_text_key = xxhash64(coalesce(docs["text"].cast("string"), lit("")))
    join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        doc_text_key == keys["text_key"]
    )
    return docs.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_IDS else keys,
        join_condition,
        how,
    )


def _path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"
