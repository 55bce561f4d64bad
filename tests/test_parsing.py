"""Tests for parsing lines, messages and cache entries. All inputs are synthetic, and some are deliberately malformed."""

import datetime
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfrank import schemas
from shelfrank.sources.layouts import PRODUCT_LINE, RATING_LINE, USER_LINE
from shelfrank.sources.messages import (
    MessageTopic,
    from_kafka_records,
    parse_messages,
    filter_valid_ratings,
)
from tests.compare import rows_of

ASCII_CONTROL_AND_SPACE = "".join(map(chr, range(33)))


def create_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), schemas.LINE)


def parse_rating(line: str) -> tuple | None:
    """Parse a rating line, or return None if it is malformed. Pure-Python reference implementation."""
    fields = line.rstrip(" ").split(" ")
    if len(fields) < 4 or not all(
        re.fullmatch("[+-]?[0-9]+", fields[index]) for index in (0, 1, 3)
    ):
        return None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        fields[2].strip(ASCII_CONTROL_AND_SPACE),
    ):
        return None
    user_id = int(fields[0])
    product_id = int(fields[1])
    score = float(fields[2].strip(ASCII_CONTROL_AND_SPACE))
    rated_at = int(fields[3])
    in_range = all(
        -limit <= value < limit
        for value, limit in ((user_id, 2**63), (product_id, 2**63), (rated_at, 2**31))
    )
    return (
        (user_id, product_id, score, rated_at)
        if in_range and math.isfinite(score)
        else None
    )


def test_malformed_rating_lines_report_first_error(spark):
    expected_errors = {
        "": ("too_few_fields", None),
        "1 2 4.0  ": ("too_few_fields", None),
        "x y z": ("too_few_fields", None),
        "x y z w": ("bad_id", 1),
        "1  2 5.0 9": ("bad_id", 2),
        "1 9223372036854775808 5.0 9": ("bad_id", 2),
        "1 2 NaN x": ("bad_score", 3),
        "1 2 4f 9": ("bad_score", 3),
        "1 2 1e400 9": ("bad_score", 3),
        "1 2 4 2147483648": ("bad_seconds", 4),
        "1 2 4 9\n": ("bad_seconds", 4),
    }
    rejects = RATING_LINE.rejects(create_lines_df(spark, expected_errors))
    assert {
        row.raw_line: (row.reason, row.field_number) for row in rejects.collect()
    } == expected_errors


_integer_strings = st.integers(-(2**31) - 1, 2**31).map(str) | st.from_regex(
    r"[+-]?0{0,25}[0-9]{1,20}", fullmatch=True
)
_decimal_strings = st.from_regex(
    r"[\t\x00]?[+-]?[0-9]{0,3}\.?[0-9]{0,3}([eE][+-]?[0-9]{0,3})?[\t\x1fd]?",
    fullmatch=True,
)
_junk_strings = st.text("0123456789+-.eE \t\x7f ٣", max_size=4)
_lines = st.tuples(
    _integer_strings | _junk_strings,
    _integer_strings,
    _decimal_strings,
    _integer_strings,
    _junk_strings,
).map(" ".join)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_lines, min_size=60, max_size=100))
def test_rating_parser_matches_reference(spark, lines):
    expected = [
        (line_id, *rating)
        for line_id, rating in enumerate(map(parse_rating, lines))
        if rating
    ]
    assert (
        rows_of(RATING_LINE.rows(create_lines_df(spark, lines), "line_id")) == expected
    )


def test_million_digit_fields_are_rejected_as_malformed(spark):
    digits = "1" * 1_000_000
    rejects = RATING_LINE.rejects(
        create_lines_df(spark, [f"{digits} 2 3 4", f"1 2 {digits}x 4"])
    )
    assert rows_of(rejects.select("line_id", "reason")) == [
        (0, "bad_id"),
        (1, "bad_score"),
    ]


def test_product_parser_trims_only_control_characters_and_spaces(spark):
    lines = ["+07^\t  Mug　 ^x^ A|B ^x^x^x^ ", "8^a^b^c^d^e^f^", "9^a^b^c^d^e^f^^extra"]
    assert rows_of(PRODUCT_LINE.rows(create_lines_df(spark, lines))) == [
        (7, " Mug　", "", "A|B"),
        (9, "a", "", "c"),
    ]


def test_rejected_user_lines_omit_raw_text(spark):
    rejects = USER_LINE.rejects(create_lines_df(spark, ["x ann made-up-password"]))
    assert rows_of(rejects) == [("user_lines", 0, "bad_id", 1, None)]


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    now = datetime.datetime.now(datetime.UTC)
    records = [
        (b"1|2|4.5|9", 0, 5, now),
        (b"1|3|4.5|9", 0, 6, now),
        (b"2|4|1|9", 1, 5, now),
        (None, 1, 6, now),
    ]
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    ratings = filter_valid_ratings(
        parse_messages(from_kafka_records(spark.createDataFrame(records, schema)))
    )
    message_ids = {row.product_id: row.message_id for row in ratings.collect()}
    assert len(set(message_ids.values())) == 3
    assert message_ids[2] < message_ids[3]


@pytest.mark.parametrize(
    ("limit", "expected"), [(None, {}), (500, {"maxOffsetsPerTrigger": "500"})]
)
def test_topic_starts_from_latest_offsets(limit, expected):
    base_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "recommender",
        "startingOffsets": "latest",
    }
    assert (
        MessageTopic("broker:9092", messages_per_batch=limit).options()
        == base_options | expected
    )


def test_topic_forwards_consumer_options_and_omits_them_from_repr():
    topic = MessageTopic(
        "broker:9092",
        consumer={"group.id": "shop", "kafka.security.protocol": "SASL_SSL"},
    )
    assert (
        topic.options().items()
        >= {"kafka.group.id": "shop", "kafka.security.protocol": "SASL_SSL"}.items()
    )
    assert "SASL_SSL" not in repr(topic)
