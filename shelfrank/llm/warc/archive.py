"""A content-addressed archive that deduplicates payloads by SHA-256 and stores record headers separately."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    octet_length,
    raise_error,
    sha2,
    when,
)

from shelfrank.functions import ColumnOrName
from shelfrank.llm.tables import LONG_VALUE_OPTIONS
from shelfrank.session import create_small_df, with_shuffle_cleanup
from shelfrank.sources.files import Folder

_TABLES = {
    "headers": "file string, position bigint, header binary, address string",
    "payloads": "address string, payload binary",
}


class CorruptArchiveError(RuntimeError):
    """Raised when multiple payloads have the same content address."""


def address_of(payload: ColumnOrName) -> Column:
    """Return the payload's SHA-256 content address, or null for null or empty payloads, which are not stored."""
    return when(octet_length(payload) > 0, sha2(payload, 256))


class Archive:
    """Two Parquet tables in one folder on any Spark-supported file system. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def add_records(self, records: DataFrame) -> None:
        """Append all records, including duplicates. Null headers and payloads are treated as empty."""
        self.add(
            records.withColumn("address", address_of("payload")),
            records.select("payload"),
        )

    def add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append headers, each with the ``address`` of its payload, and any payloads not already archived.

        Payloads are written first, so an interrupted run leaves no orphaned headers, and payload
        writes are idempotent. Payloads are deduplicated by content, first within each task, and
        only then checked for hash collisions.
        """
        payloads = payloads.where(octet_length("payload") > 0)
        new_payloads = payloads.select(
            address_of("payload").alias("address"), "payload"
        )
        if self._exists("payloads"):
            new_payloads = new_payloads.join(
                self.payloads.select("address"), "address", "left_anti"
            )
        self._append("payloads", new_payloads.distinct())
        if (
            collision := self.payloads.groupBy("address")
            .count()
            .where(col("count") > 1)
            .first()
        ):
            raise CorruptArchiveError(
                f"{collision['count']} payloads have the address {collision.address}."
            )
        header = coalesce("header", lit(b"")).alias("header")
        self._append(
            "headers",
            headers.select("file", col("position").cast("bigint"), header, "address"),
        )

    @property
    def headers(self) -> DataFrame:
        return self._read("headers")

    @property
    def payloads(self) -> DataFrame:
        return self._read("payloads")

    def records(self) -> DataFrame:
        """Reconstruct the original records byte for byte. Reading fails on a missing payload or checksum mismatch.

        A payload shared by many records skews the join, which adaptive query execution handles.
        """
        headers = self.headers
        verified_payload = when(sha2("payload", 256) == col("address"), col("payload"))
        payloads = self.payloads.withColumn("payload", verified_payload)
        joined = headers.where(isnotnull("address")).join(payloads, "address", "left")
        error = raise_error(concat(lit("Missing or damaged payload "), "address"))
        with_payload = joined.select(
            "file", "position", "header", coalesce("payload", error).alias("payload")
        )
        return with_payload.union(
            headers.where(isnull("address")).select(
                "file", "position", "header", lit(b"")
            )
        )

    def _append(self, table: str, df: DataFrame) -> None:
        with_shuffle_cleanup(df).write.options(**LONG_VALUE_OPTIONS).parquet(
            f"{self._folder}/{table}", mode="append"
        )

    def _read(self, table: str) -> DataFrame:
        if not self._exists(table):
            return create_small_df(self._spark, [], _TABLES[table])
        return self._spark.read.schema(_TABLES[table]).parquet(
            f"{self._folder}/{table}"
        )

    def _exists(self, table: str) -> bool:
        return Folder(self._spark, self._folder).has(table)
