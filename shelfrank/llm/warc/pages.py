"""Archive web pages as WARC 1.1 response and revisit records, and extract page metadata from those records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    when,
)

from shelfrank.llm.tables import stored
from shelfrank.llm.warc.archive import Archive

# Below this payload size, the overhead of a revisit record cancels out the space saved.
MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The standard WARC profile for a revisit whose payload digest matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UUID_PARTS_PATTERN = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"


def archive_pages(
    pages: DataFrame,
    archive: Archive,
    file: str = "pages",
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Add a record to the archive for each row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id becomes the response and the rest become revisits.
    Null ids sort first, and ties are broken by record id. Smaller payloads are always written as responses.
    Duplicate rows produce identical records. URL whitespace is percent-encoded; a null URL becomes ``about:blank``.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    metadata_cols = sha2(payload, 256).alias("digest"), octet_length(payload).alias(
        "size"
    )
    captures = pages.select(
        col("page_id").cast("bigint"),
        _target_uri(col("url").cast("string")).alias("uri"),
        *metadata_cols,
    )
    record_hash = md5(concat_ws(" ", "page_id", "uri", "digest"))
    record_id = regexp_replace(
        record_hash, _UUID_PARTS_PATTERN, "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )
    captures = stored(captures.withColumn("record_id", record_id))

    originals = (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id", "uri")).alias("original"),
            count("*").alias("copies"),
        )
    )
    is_revisit = (col("original.record_id") != col("record_id")).eqNullSafe(True)
    headers = captures.join(
        stored(originals.where(col("copies") > 1)), "digest", "left"
    ).select(
        lit(file).alias("file"),
        col("page_id").alias("position"),
        _build_header(is_revisit, date).cast("binary").alias("header"),
        when(~is_revisit & (col("size") > 0), col("digest")).alias("address"),
    )
    archive.add(headers, pages.select(payload.alias("payload")))


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and digest, record type, ``refers_to`` and URL of each response or revisit.

    Size and SHA-1 are computed from the payload bytes. A revisit takes them from the response it
    references, whose page id is ``refers_to``. If that response is missing, all three are null.
    """
    index = stored(
        records.select(
            extract_header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            extract_header_field("WARC-Target-URI").alias("url"),
            extract_header_field("WARC-Type").alias("record_type"),
            extract_header_field("WARC-Record-ID").alias("record_id"),
            extract_header_field("WARC-Refers-To").alias("target_id"),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    responses = index.where(col("record_type") == "response")
    targets = responses.select(
        "record_id",
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = index.where(col("record_type") == "revisit").select(
        "page_id", "url", "record_type", "target_id"
    )
    resolved = revisits.join(
        targets.distinct(), col("target_id") == col("record_id"), "left"
    )
    return (
        responses.withColumn("refers_to", lit(None).cast("bigint"))
        .select(columns)
        .union(resolved.select(columns))
    )


def extract_header_field(name: str) -> Column:
    """Extract a field's value from the WARC section of ``header``, or null if it is missing or empty."""
    warc_header = substring_index(
        make_valid_utf8(col("header").cast("string")), "\r\n\r\n", 1
    )
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _build_header(is_revisit: Column, date: str) -> Column:
    http_header = format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(url, lit("about:blank"))
