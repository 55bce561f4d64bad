"""Read and write Parquet directories on any Hadoop-compatible file system.

A bucketed table has subdirectories such as ``bucket=3of64``, based on the CRC-32 of a column cast to string.
Lookups list and read only the buckets for the requested values, regardless of the table's total size.
"""

import logging
import re
import zlib
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, crc32, lit, zeroifnull
from pyspark.sql.types import StructType

from shelfrank.schemas import TableSpec
from shelfrank.session import count_task_slots

logger = logging.getLogger(__name__)

# Session config key for the number of buckets. Defaults to one bucket per cluster core.
BUCKET_COUNT_KEY = "spark.shelfrank.buckets"
_MIN_BUCKETS = 8

_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Spark decodes thousands of rows per batch, but a batch never spans row groups, so small row groups cap its size.
_LONG_LIST_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_folder(
    df: DataFrame, spec: TableSpec, path: str, buckets: int | None = None
) -> None:
    """Overwrite ``path`` with the columns in ``spec``, applying its bucketing and Bloom filters for lookups."""
    spark = df.sparkSession
    df = df.select(StructType.fromDDL(spec.schema).names)
    partition_cols = []
    buckets = buckets or int(
        spark.conf.get(BUCKET_COUNT_KEY, None)
        or max(_MIN_BUCKETS, count_task_slots(spark))
    )
    if spec.bucket_by and buckets > 1:
        index = crc32(col(spec.bucket_by).cast("string").cast("binary")) % buckets
        df = df.withColumn("bucket", concat(zeroifnull(index), lit(f"of{buckets}")))
        partition_cols = ["bucket"]
        # Unlike a repartition, a rebalance splits skewed buckets.
        df = df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", spec.bucket_by
        )
    options = _OPTIONS | {
        f"parquet.bloom.filter.enabled#{column}": "true" for column in spec.lookup_by
    }
    if spec.long_lists:
        options |= _LONG_LIST_OPTIONS
    df.write.options(partitionOverwriteMode="static", **options).parquet(
        path, "overwrite", partition_cols
    )
    logger.debug("Wrote %s", path)


def read_folders(
    spark: SparkSession,
    spec: TableSpec,
    paths: list[str],
    lookup_ids: Collection | None = None,
) -> DataFrame:
    """Read zero or more Parquet directories, optionally pruning to the buckets for ``lookup_ids``."""
    if spec.bucket_by and lookup_ids is not None:
        checksums = {zlib.crc32(str(value).encode()) for value in lookup_ids}
        paths = [
            bucket_path
            for path in paths
            for bucket_path in _find_bucket_paths(spark, path, checksums)
        ]
    if paths:
        return (
            spark.read.schema(spec.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
    schema = StructType.fromDDL(spec.schema)
    return (
        spark.range(0)
        .limit(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
    )


def _find_bucket_paths(
    spark: SparkSession, path: str, checksums: set[int]
) -> list[str]:
    bucket_dirs = [
        name
        for name in Folder(spark, path).names_in()
        if re.fullmatch(r"bucket=\d+of\d+", name)
    ]
    if not bucket_dirs:
        return [path]
    buckets = int(bucket_dirs[0].rpartition("of")[2])
    target_dirs = {f"bucket={checksum % buckets}of{buckets}" for checksum in checksums}
    return [f"{path}/{name}" for name in bucket_dirs if name in target_dirs]


class Folder:
    """A wrapper around the session's Hadoop FileSystem for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_class = partial(getattr, spark._jvm)
        self._to_path = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str = ".") -> bool:
        return self._system.exists(self._child(name))

    def names_in(self) -> list[str]:
        return self._names(self._system.listStatus(self._root)) if self.has() else []

    def names_matching(self, pattern: str) -> list[str]:
        """Return the basenames of the paths under this directory that match a glob pattern."""
        return self._names(self._system.globStatus(self._child(pattern)))

    def size(self) -> int:
        return self._system.getContentSummary(self._root).getLength()

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._root)

    def claim(self, directory: str, marker_name: str) -> bool:
        """Atomically create ``directory`` with an empty marker file. Return False if another writer created it first.

        Relies on a rename never overwriting a non-empty directory, which holds on both HDFS and POSIX file systems.
        """
        target_dir = self._child(directory)
        staging_dir = self._to_path(target_dir.getParent(), f"_draft-{marker_name}")
        self._system.create(self._to_path(staging_dir, marker_name), False).close()
        self._system.rename(staging_dir, target_dir)
        return self.has(f"{directory}/{marker_name}")

    def remove(self, name: str) -> None:
        self._system.delete(self._child(name), True)

    def _names(self, statuses) -> list[str]:
        # Serialize the paths in the JVM, as {hdfs:/a,hdfs:/b}, to make one Py4J call instead of several per path.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized_paths = self._java_class(
            "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        scheme = serialized_paths.partition("/")[0]
        return [
            path.rpartition("/")[2]
            for path in serialized_paths.split(f",{scheme}/")
            if path
        ]

    def _child(self, name: str):
        return self._to_path(self._root, name)
