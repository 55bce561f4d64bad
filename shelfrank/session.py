"""Utilities for Spark session configuration, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    # Every micro-batch runs the same query plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up the shuffle files and checkpoints that accumulate across iterations and micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing per-column call sites and verbose plan descriptions costs more than processing a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

_PLANNING_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Exploding array columns multiplies the data size, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let adaptive query execution resize the partitions of cached tables too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Our filters only drop a few invalid rows, so a runtime Bloom filter isn't worth the extra scan.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}
_ADAPTIVE_BROADCAST_THRESHOLD = "64m"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "shelfrank",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session tuned for shelfrank jobs."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Tune query planning for skewed ratings and nested arrays, preserving any explicitly set values."""
    broadcast_limit = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
        or _ADAPTIVE_BROADCAST_THRESHOLD
    )
    settings = {
        **_PLANNING_SETTINGS,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": broadcast_limit,
    }
    for key, value in settings.items():
        set_default(spark, key, value)
    return spark


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a configured session with a copy of the caller's settings, so that changes don't affect the caller."""
    session = spark.newSession()
    # A builder can set core configs, such as the checkpoint directory, on a running session. Allow copying those too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return configure(session)


def get_configured_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if ``configure`` has been applied to it, otherwise a new isolated session."""
    is_configured = all(
        spark.conf.get(key, None) is not None for key in _PLANNING_SETTINGS
    )
    return spark if is_configured else create_isolated_session(spark)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session of the same application, so it is planned with that session's settings."""
    view_name = f"shelfrank_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame to an isolated session that deletes shuffle files after each query.

    Otherwise, shuffle files from every step of a job stay on executor disks until a later garbage collection.
    """
    session = create_isolated_session(rows.sparkSession)
    set_default(session, _SHUFFLE_CLEANUP_KEY, "true")
    return rebind_to_session(session, rows)


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which must be accessible to all executors.

    Uses the session's ``spark.checkpoint.dir``. Only local sessions can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/shelfrank-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def iterating_over(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache an iterative algorithm's input within the context. Results needed afterwards must be checkpointed.

    Yields the DataFrame in an isolated session that deletes shuffle files after each query until the context exits.
    """
    spark = create_isolated_session(rows.sparkSession)
    rows = rebind_to_session(spark, rows)
    try:
        # Materialize the cache so that Spark knows its partitioning and can avoid reshuffling it.
        rows.persist().count()
        set_default(spark, _SHUFFLE_CLEANUP_KEY, "true")
        yield rows
    finally:
        rows.unpersist()
        spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it requires no Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(pa.array(rows, to_arrow_type(struct)).flatten(), struct.names), struct
    )


def count_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
