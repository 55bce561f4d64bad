"""Tests that queries match their reference SQL on sample, edge-case and empty tables."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from shelfrank.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm import corpora

REFERENCE_SQL = {
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.warc_round_trip: queries_sql.PAGE_RECORDS,
    queries.quality_verdicts: queries_sql.BASE_QUALITY_SIGNALS,
}
QUERIES_WITHOUT_SQL = [
    queries.secret_findings,
    queries.packed_sequences,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.benchmark_contamination,
    queries.language_predictions,
]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run SQL in DuckDB, which lacks CRC-32, with a ``crc32`` macro that looks up precomputed id checksums."""
    doc_ids = [str(row[0]) for row in corpora.read(data_dir, "documents")]
    with duckdb.connect() as connection:
        checksums = pa.array(
            [zlib.crc32(doc_id.encode()) for doc_id in doc_ids], pa.int64()
        )
        connection.register(
            "checksums",
            pa.table({"name": pa.array(doc_ids, pa.string()), "checksum": checksums}),
        )
        connection.execute(
            "CREATE MACRO crc32(x) AS (SELECT checksum FROM checksums WHERE name = x)"
        )
        for name in corpora.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    "corpus", ["sample_corpus", "odd_corpus", "blank_corpus", "empty_corpus"]
)
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_leading_columns_match_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    if corpus == "odd_corpus":
        request.getfixturevalue("as_if_large")
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    assert_same_rows(
        query(spark, data_dir).toArrow().select(range(expected.num_columns)), expected
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_null_text_corpus_returns_expected_row_count(spark, blank_corpus, query):
    expected_count = {queries.secret_findings: 0, queries.packed_sequences: 1}.get(
        query, 2
    )
    assert len(query(spark, blank_corpus).collect()) == expected_count
