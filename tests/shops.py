"""Small input datasets for tests. All data is synthetic, including the passwords and malformed lines."""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LIST_TYPE = pa.list_(pa.struct({"product_id": pa.int64(), "score": pa.float64()}))
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINES_SCHEMA = pa.schema({"line_id": pa.int64(), "raw_line": pa.string()})
SCHEMAS = {
    "ratings": pa.schema(
        {
            "user_id": pa.int64(),
            "product_id": pa.int64(),
            "score": "double",
            "rated_at": "int32",
        }
    ),
    "products": pa.schema(
        {
            "product_id": pa.int64(),
            "product_name": "str",
            "image_url": "str",
            "categories": "str",
        }
    ),
    "product_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "rating_messages": pa.schema(
        {"message_id": pa.int64(), "received_at": _TIMESTAMP_TYPE, "payload": "str"}
    ),
    "recent_lists": pa.schema(
        {"cache_key": pa.string(), "entries": pa.list_(pa.string())}
    ),
    "product_neighbors": pa.schema(
        {"product_id": pa.int64(), "recommends": _LIST_TYPE}
    ),
    "served_lists": pa.schema(
        {"list_id": pa.int64(), "user_id": pa.int64(), "recommends": _LIST_TYPE}
    ),
    "user_factors": pa.schema(
        {"user_id": pa.int64(), "features": pa.list_(pa.float32())}
    ),
    "product_factors": pa.schema(
        {"product_id": pa.int64(), "features": pa.list_(pa.float32())}
    ),
}

_EXTREME_IDS = [0, -5, 2**33 + 1, 2**53 + 1, 2**63 - 1, -(2**63)]
USERS = [*range(1, 30), *_EXTREME_IDS]
PRODUCTS = [*range(1, 70), *_EXTREME_IDS]
HOT_USER, HOT_PRODUCT = 7, 3

_NEW_YEAR = 1_704_067_200
_EDGE_CASE_TIMESTAMPS = [
    -1,
    0,
    2**31 - 1,
    -(2**31),
    _NEW_YEAR,
    _NEW_YEAR - 1,
    _NEW_YEAR - 8 * 3600,
]
_INVALID_ENTRIES = [None, (None, 0.9), (2, None), (4, math.nan), (5, math.inf)]
_EDGE_CASE_RATING_TEXTS = [
    "",
    "user product score time",
    "1 2 4.0",
    "1 2 4.0 ",
    "1  2 4.0 9",
    " 1 2 4.0 9",
    "1 2 NaN 9",
    "1 2 1e999 9",
    "1 2 4,5 9",
    "1 2 4.0d 9",
    "1 2 0x1p2 9",
    "1 2 4.0 1704067200000",
    "1 2 4.0 9\t",
    "1.0 2 4.0 9",
    "9223372036854775808 2 4.0 9",
    "１ 2 4.0 9",
    "+7 007 45e-1 +9",
    "7 7 \t4.5\t 9 extra fields  ",
    "8 9 .5 -1",
    "8 10 5. 0",
    "8 11 -0 5",
    "8 11 0 5",
]


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def to_arrow(table_name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name].names, row)) for row in rows], SCHEMAS[table_name]
    )


def read(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build skewed tables with every kind of dirty data. One user and one product each have a third of the rows."""
    rng = random.Random(11)
    rating_texts = [" ".join(map(str, _make_rating(rng))) for _ in range(120)]
    return {
        "ratings": _ratings(rng),
        "products": _make_products(rng),
        "product_lines": list(enumerate(_make_product_lines(rng), 1)),
        "rating_lines": list(
            enumerate([*rating_texts, *_EDGE_CASE_RATING_TEXTS, *rating_texts[:5]], 1)
        ),
        "user_lines": list(enumerate(_make_user_lines(), 1)),
        "rating_messages": _make_messages(rng),
        "recent_lists": _make_cache_rows(rng),
        "product_neighbors": [
            (product_id, _entries(rng, 90 if product_id == HOT_PRODUCT else 30))
            for product_id in PRODUCTS[:-9]
        ],
        "served_lists": [
            (list_id, _sample_skewed_id(rng, USERS, HOT_USER), _entries(rng, 20))
            for list_id in range(45)
        ],
        "user_factors": _vectors(rng, USERS[3:]),
        "product_factors": _vectors(rng, PRODUCTS[2:]),
    }


def _sample_skewed_id(rng: random.Random, ids: list[int], hot_id: int) -> int:
    return hot_id if rng.random() < 1 / 3 else rng.choice(ids)


def _make_rating(rng: random.Random) -> tuple:
    rated_at = (
        rng.choice(_EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.15
        else _NEW_YEAR + 86400 * rng.randrange(-150, 60, 3)
    )
    return (
        _sample_skewed_id(rng, USERS, HOT_USER),
        _sample_skewed_id(rng, PRODUCTS, HOT_PRODUCT),
        rng.randint(2, 10) / 2,
        rated_at,
    )


def _ratings(rng: random.Random) -> list[tuple]:
    rows = [_make_rating(rng) for _ in range(450)]
    rows_with_nulls = [
        (None, 1, 4.0, 5),
        (1, None, 4.0, 5),
        (1, 40, None, 5),
        (2, 41, 4.0, None),
        (None, None, None, None),
    ]
    edge_score_rows = [
        (9, 42 + n, score, 5)
        for n, score in enumerate([math.nan, math.inf, -math.inf, -1.0, 0.0, 10.0])
    ]
    sparse_user_rows = [(100, 1, 5.0, 5), (101, 200, 2.0, 5), (101, 200, 2.0, 5)]
    return [
        *rows,
        *rows[:20],
        *[rows[0]] * 30,
        *rows_with_nulls * 2,
        *edge_score_rows * 2,
        *sparse_user_rows,
    ]


def _make_products(rng: random.Random) -> list[tuple]:
    names = [
        "Mug",
        "mug",
        "",
        None,
        'The "big" one',
        "Café",
        "茶杯",
        "\U0001f375",
        "Ａ",
    ]
    categories = [
        "Home|Kitchen",
        "Home",
        " Home\t|home|Home",
        "",
        None,
        "||Toys|",
        "Toys| Games",
    ]
    ids = [*PRODUCTS[:20], *PRODUCTS[25:], *[HOT_PRODUCT] * 20, *PRODUCTS[:15], 300]
    return [
        (
            id_,
            rng.choice(names),
            rng.choice([None, "a.png", "b.png"]),
            rng.choice(categories),
        )
        for id_ in ids
    ]


def _make_product_lines(rng: random.Random) -> list[str]:
    valid_lines = [
        f"{rng.choice(PRODUCTS)}^{rng.choice(['Mug', 'mug', ''])}^x^Home^x^x^x^a.png"
        for _ in range(60)
    ]
    malformed_lines = [
        "",
        "^^^^^^^^",
        "id^name^a^b^c^d^e^f",
        "1^a^b^c^d^e^f^",
        "1^a^b^c^d^e^f^^^",
        " 1^a^b^c^d^e^f^g",
    ]
    valid_edge_cases = [
        "+0400^\t　名  ^^ A|B ^^^^ ",
        "401^a^b^c^d^e^f^^i",
        '402^"a^b"^c^d^e^f^g\\^h^^',
    ]
    return [*valid_lines, *malformed_lines, *valid_edge_cases, *valid_lines[:3]]


def _make_user_lines() -> list[str]:
    valid_lines = [
        f"{id_} name{id_} not-a-secret"
        for id_ in [*USERS[:25], *USERS[-3:], 100, 500, 500]
    ]
    return [
        *valid_lines,
        "",
        "12 alone",
        "12 alone  ",
        "x12 name not-a-secret",
        "501  nameless",
        "502 \tpadded\t pw extra",
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(240):
        user_id, product_id, score, late_timestamp = _make_rating(rng)
        received_at = _NEW_YEAR - 7200 + 60 * index + 0.75
        rated_at = rng.choice(
            [
                late_timestamp,
                *(
                    int(received_at) + offset
                    for offset in (0, 0, -5, -3600, -3601, 3600, 3601)
                ),
            ]
        )
        payload = f"{user_id}|{product_id}|{score}|{rated_at}"
        if index % 8 == 7:
            edge_case_payloads = [
                None,
                *(text.replace(" ", "|") for text in _EDGE_CASE_RATING_TEXTS),
            ]
            payload = (
                edge_case_payloads[index // 8]
                if index // 8 < len(edge_case_payloads)
                else rng.choice(rows)[2]
            )
        rows.append(
            (
                3 * index,
                datetime.datetime.fromtimestamp(received_at, datetime.UTC),
                payload,
            )
        )
    return rows


def _make_cache_rows(rng: random.Random) -> list[tuple]:
    def make_entry() -> str | None:
        if rng.random() < 0.15:
            return rng.choice(
                [None, "", "5", "5:", ":4", "x:4", "5:NaN", " 6 :\t4.5 ", "+8:5:extra"]
            )
        return (
            f"{_sample_skewed_id(rng, PRODUCTS, HOT_PRODUCT)}:{rng.randint(2, 10) / 2}"
        )

    malformed_keys = [
        "userid:1",
        "userId:01",
        "userId:+1",
        "userId:1 ",
        "userId:1:old",
        "userId:-0",
        f"userId:{2**63}",
        "x",
    ]
    keys = [*(f"userId:{id_}" for id_ in USERS[2:]), *malformed_keys]
    return [
        (key, [make_entry() for _ in range(rng.choice([0, 3, 21, 40]))]) for key in keys
    ]


def _entries(rng: random.Random, length: int) -> list[tuple | None]:
    def make_entry() -> tuple | None:
        if rng.random() < 0.08:
            return rng.choice(_INVALID_ENTRIES)
        score = (
            0.95
            if rng.random() < 0.025
            else rng.choice([-0.25, 0.25, 0.4, 0.45, 0.5, 0.5, 0.625, 0.75, 0.8])
        )
        return rng.choice([HOT_PRODUCT, *PRODUCTS]), score

    return (
        []
        if length < 90 and rng.random() < 0.1
        else [make_entry() for _ in range(length)]
    )


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    centroids = [[rng.gauss(0, 1) for _ in range(50)] for _ in range(2)]
    valid = [[value + rng.gauss(0, 1) for value in rng.choice(centroids)] for _ in ids]
    invalid = [
        [],
        valid[0][:49],
        [*valid[0], 1.0],
        *([bad_value, *valid[0][1:]] for bad_value in (None, math.nan, -math.inf)),
    ]
    scaled = [[factor * value for value in valid[0]] for factor in (0, 2, -1)]
    duplicates = valid[:1] * (len(ids) // 3)
    vectors = [*invalid, *scaled, *duplicates, *valid][: len(ids)]
    rng.shuffle(vectors)
    return list(zip(ids, vectors))
