"""Tests for running operators from the command line."""

import pytest

from shelfrank.llm import queries
from shelfrank.llm.__main__ import QUERIES, main
from tests.compare import rows_of


def test_writes_query_result_as_parquet(spark, odd_corpus, tmp_path):
    main(
        ["bpe_round_trip", "--input", odd_corpus, "--output", str(tmp_path / "result")]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result"))) == rows_of(
        queries.bpe_round_trip(spark, odd_corpus)
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert QUERIES.keys() <= set(capsys.readouterr().out.splitlines())
