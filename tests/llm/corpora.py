"""Builders for small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": "str", "html": "str"}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": "str"}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": "int32", "toxic": "int32"}),
}

SYLLABLES = {
    "en": "th er on an ing ed wh ou ea st".split(),
    "de": "sch ei ung keit ü ä tz ge be ver".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "12 345 !?",
    "ÀB àb ÀB àb x　y\x85z \x00",
    "it's  we'll 'd ''s \n\n    tabs\t\tend  ",
    "漢字と😀 é ²³ ٣ İstanbul ǅ",
    "<|endoftext|> a<|endoftext|><|endoftext|>  <|endoftext",
    "same line\nsame line\n \n \nsame line\r\nother\nsame line",
    "x" * 5000,
    "ab " * 3000,
]

# Column names that the operators create, used to test for name collisions.
CLASHING_COLUMNS = (
    "text_key other_doc_id term n count copies score ids path row found between component kept shard "
    "stratum held_out window start n_words lang_pred value position"
).split()


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: list[int], suffix: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{pos}x{suffix}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with unique ids: prose, edge-case texts, a very long text, duplicates, nulls and extreme ids."""
    langs = ["en", "en", "de"] * 14
    rows = [
        document(n, prose(n, 20 + 3 * n, lang), lang) for n, lang in enumerate(langs)
    ]
    rows += [
        document(100 + n, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    duplicates = [rows[40][1], rows[40][1].upper(), replace_words(rows[40][1], [9])]
    rows += [
        document(id_, text)
        for id_, text in zip((-(2**63), 2**63 - 1, 2**53 + 1), duplicates, strict=True)
    ]
    return [*rows, document(200, prose(200, 120_000))]


def make_dirty_documents() -> list[tuple]:
    """Build the edge-case documents (except the longest), plus duplicate rows, duplicate ids and null ids."""
    rows = make_edge_case_documents()[:-1]
    null_id_rows = [
        document(None, prose(301, 60)),
        *[document(None, prose(302, 70))] * 2,
        (None,) * 5,
    ]
    return [*rows, *[rows[30]] * 3, document(31, prose(300, 80)), *null_id_rows]


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(name, rows)).repartition(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, "documents", [document(*row) for row in enumerate(texts)])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def write(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def _to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )
