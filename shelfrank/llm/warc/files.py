"""Read and write standard ``.warc`` and ``.warc.gz`` files, compatible with other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat

_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_RECORDS_PER_BATCH = 256


def write_warc_files(records: DataFrame, path: str, compress: bool = False) -> None:
    """Write the records as WARC files to a new directory, sorted by ``file`` and ``position``."""
    sorted_records = records.orderBy("file", "position").select(
        concat("header", "payload").cast("string")
    )
    sorted_records.write.text(
        path, compression="gzip" if compress else "none", lineSep=_BLANK_LINE.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``path``. Each task loads one file at a time, which must be under 2 GB.

    A truncated or non-WARC file fails the job with an error that gives the file name and record position.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for records in batched(
                    _parse_records(file_path, content.as_buffer()), _RECORDS_PER_BATCH
                ):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*records))),
                        ["file", "position", "header", "payload"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_files, "file string, position bigint, header binary, payload binary"
    )


def _parse_records(
    file_path: str, content: pa.Buffer
) -> Iterator[tuple[str, int, bytes, bytes]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    for position, header in enumerate(iter(lambda: _read_next_header(stream), b"")):
        length_match = (
            _CONTENT_LENGTH_PATTERN.search(header)
            if header.startswith(b"WARC/")
            else None
        )
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"Record {position} of {file_path} is not a complete WARC record."
            )
        payload = (
            block.partition(_BLANK_LINE)[2]
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else block
        )
        yield file_path, position, header + block[: len(block) - len(payload)], payload


def _read_next_header(stream: BinaryIO) -> bytes:
    lines = [stream.readline()]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    return b"".join(lines)
