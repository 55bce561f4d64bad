"""The warehouse: a directory of Parquet tables that jobs use to share their results.

There are three table types, one per write mode:

* a ``Table`` is fully overwritten,
* a ``BatchLog`` appends one partition per micro-batch or delivery,
* a ``KeyedTable`` supports upserts and atomic replacement with concurrent readers.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.schemas import TableSpec
from shelfrank.session import get_configured_session, run_in_parallel, new_temp_path
from shelfrank.sources.files import Folder, read_folders, write_folder
from shelfrank.sources.keyed import KeyedTable, validate_label


class Table:
    """A plain Parquet directory. Spark adds the ``_SUCCESS`` marker only once a write completes."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def exists(self) -> bool:
        return Folder(self.spark, self.path).has("_SUCCESS")

    def read(self, lookup_ids: Collection | None = None) -> DataFrame:
        """Read the full table, or only the buckets for ``lookup_ids``."""
        if not self.exists():
            raise FileNotFoundError(f"There is no complete table at {self.path}.")
        return read_folders(self.spark, self.spec, [self.path], lookup_ids)

    def replace(self, df: DataFrame) -> None:
        write_folder(df, self.spec, self.path)


class BatchLog:
    """An append-only Parquet table. Retrying an incomplete batch overwrites only that batch's partition."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been committed."""
        return Folder(self.spark, self.path).has(
            f"batch={validate_label(label)}/_SUCCESS"
        )

    def read(self) -> DataFrame:
        """Read all batches, returning an empty DataFrame if there are none."""
        return read_folders(
            self.spark,
            self.spec,
            [self.path] if Folder(self.spark, self.path).has() else [],
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch unless it has already been committed."""
        if not self.has(label):
            write_folder(df, self.spec, f"{self.path}/batch={label}")


StoredTable = Table | KeyedTable


class Warehouse:
    """A collection of tables, each stored at ``<root>/<table name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._keyed: dict[TableSpec, KeyedTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse under the session's checkpoint directory."""
        return cls(get_configured_session(spark), new_temp_path(spark))

    def table(self, spec: TableSpec) -> StoredTable:
        """Return an overwritable table: a ``KeyedTable`` if ``spec`` has a key, otherwise a ``Table``."""
        return (
            self.keyed(spec) if spec.key else Table(self.spark, self._path(spec), spec)
        )

    def keyed(self, spec: TableSpec) -> KeyedTable:
        if spec not in self._keyed:
            self._keyed[spec] = KeyedTable(self.spark, self._path(spec), spec)
        return self._keyed[spec]

    def log(self, spec: TableSpec) -> BatchLog:
        return BatchLog(self.spark, self._path(spec), spec)

    def open(self, spec: TableSpec) -> StoredTable:
        """Return a table written by an upstream job, raising if it is missing or incomplete."""
        table = self.table(spec)
        if not table.exists():
            raise FileNotFoundError(f"There is no complete table at {table.path}.")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        return self.open(spec).read()

    def fill(self, spec: TableSpec, df: DataFrame) -> StoredTable:
        """Overwrite a table with ``df``."""
        table = self.table(spec)
        table.replace(df)
        return table

    def fill_all(self, dfs_by_spec: Mapping[TableSpec, DataFrame]) -> list[StoredTable]:
        """Overwrite multiple tables in parallel."""
        return run_in_parallel(
            self.spark,
            *(partial(self.fill, spec, df) for spec, df in dfs_by_spec.items()),
        )

    def store(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.fill(spec, df).read()

    def expire_own_writes(self) -> None:
        """Expire the superseded writes that were made through this instance."""
        for table in list(self._keyed.values()):
            table.expire_own_writes()

    def _path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"
