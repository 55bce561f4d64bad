"""Tests that WARC records round-trip through the archive byte for byte."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from shelfrank.llm.warc import archive as archive_module
from shelfrank.llm.warc.archive import Archive, CorruptArchiveError
from shelfrank.llm.warc.files import read_warc_files, write_warc_files
from shelfrank.llm.warc.pages import archive_pages, describe_pages
from tests.compare import rows_of
from tests.llm import corpora

LARGE_HTML = "<p>é</p>" * 200


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))


def make_warc_record(record_type: str, content_type: str, block: bytes) -> bytes:
    """Build a synthetic WARC record with the irregular header spacing and casing that other writers use."""
    fields = f"warc-type:  {record_type}\r\nX-Note: caf\xe9\r\nContent-Type: {content_type}\r\ncontent-length:{len(block)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode("latin-1") + block + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [False, True])
def test_external_warc_round_trips_exactly_with_deduplicated_payloads(
    spark, archive, tmp_path, compress
):
    image = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    responses = [
        b"HTTP/1.1 200 OK\r\nN: %d\r\n\r\n%s" % (index, image) for index in range(300)
    ]
    records = [
        make_warc_record("warcinfo", "text/plain", b"a\r\n\r\nb"),
        make_warc_record("metadata", "text/plain", b""),
    ]
    records += [
        make_warc_record("response", "application/http", block) for block in responses
    ]
    (tmp_path / "in.warc").write_bytes(
        b"".join(map(gzip.compress, records) if compress else records)
    )

    archive.add_records(read_warc_files(spark, str(tmp_path / "in.warc")))
    assert rows_of(archive.payloads.select("payload")) == [(image,), (b"a\r\n\r\nb",)]
    write_warc_files(archive.records(), str(tmp_path / "out"), compress)
    written = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("out/part-*"))
    )
    assert (gzip.decompress(written) if compress else written) == b"".join(records)


def test_pages_are_archived_as_response_and_revisit_records(
    spark, archive, tmp_path, as_if_large
):
    rows = [
        (1, "http://a.example/a b", LARGE_HTML),
        (9, None, LARGE_HTML),
        (None, None, LARGE_HTML),
        (2, "u", None),
        (3, "u", ""),
    ]
    rows += [(4, "u", "small"), (5, "u", "small"), rows[0], rows[1]]
    archive_pages(
        corpora.with_clashing_columns(corpora.table(spark, "pages", rows)), archive
    )
    write_warc_files(archive.records(), str(tmp_path / "out"))
    page_metadata = describe_pages(read_warc_files(spark, str(tmp_path / "out")))
    assert rows_of(
        page_metadata.select(
            "page_id", "payload_bytes", "record_type", "refers_to", "url"
        )
    ) == [
        *[(1, 1800, "revisit", 9, "http://a.example/a%20b")] * 2,
        *(
            (page_id, size, "response", None, "u")
            for page_id, size in ((2, 0), (3, 0), (4, 5), (5, 5))
        ),
        *[(9, 1800, "response", None, "about:blank")] * 2,
        (None, 1800, "revisit", 9, "about:blank"),
    ]


def test_subsequent_crawl_adds_only_new_payloads(spark, archive):
    assert archive.records().count() == 0
    for crawl_number in (1, 2):
        pages = corpora.table(
            spark, "pages", [(1, "u", LARGE_HTML), (2, "u", f"crawl {crawl_number}")]
        )
        archive_pages(pages, archive, f"crawl{crawl_number}")
    assert (archive.payloads.count(), archive.records().count()) == (3, 4)


def overwritten(payloads: pa.Table) -> pa.Table:
    return payloads.set_column(1, "payload", pa.array([b"x"] * len(payloads)))


@pytest.mark.parametrize("damage", [overwritten, lambda payloads: payloads[:0]])
def test_detects_corrupt_or_missing_payload(spark, archive, tmp_path, damage):
    archive_pages(corpora.table(spark, "pages", [(1, "u", LARGE_HTML)]), archive)
    corrupt_dir = tmp_path / "damaged"
    (corrupt_dir / "payloads").mkdir(parents=True)
    (corrupt_dir / "headers").symlink_to(Path(tmp_path, "archive", "headers"))
    pq.write_table(
        damage(archive.payloads.toArrow()), corrupt_dir / "payloads" / "part.parquet"
    )
    with pytest.raises(PySparkException, match="Missing or damaged payload"):
        Archive(spark, str(corrupt_dir)).records().collect()


def test_rejects_payload_digest_collision(spark, archive, monkeypatch):
    monkeypatch.setattr(archive_module, "address_of", lambda payload: lit("clash"))
    with pytest.raises(CorruptArchiveError):
        archive_pages(
            corpora.table(spark, "pages", [(1, "u", "one"), (2, "u", "two")]), archive
        )
    assert archive.headers.count() == 0


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        (make_warc_record("resource", "text/plain", b"whole") * 2)[:-6]
    )
    with pytest.raises(PySparkException, match="Record 1 of .*cut.warc"):
        read_warc_files(spark, str(tmp_path)).collect()
