"""Tests for checkpoint locations and isolation of the caller's session configuration."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shelfrank import session
from shelfrank.sources.inputs import Inputs

SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stand_in(master: str, settings: dict[str, str], checkpoint_dirs: list[str]):
    """Return a stub session for ``master`` that records ``setCheckpointDir`` calls in ``checkpoint_dirs``."""
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    assert (
        session.get_checkpoint_dir(
            stand_in("yarn", {"spark.checkpoint.dir": "hdfs:///c"}, checkpoint_dirs)
        )
        == "hdfs:///c"
    )
    assert checkpoint_dirs == ["hdfs:///c"]


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(session.get_checkpoint_dir(stand_in("local[2]", {}, []))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(stand_in("yarn", {}, []))


def test_truncate_lineage_writes_checkpoint_independent_of_source(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    checkpointed_df = session.truncate_lineage(
        spark.read.parquet(str(tmp_path / "source"))
    )
    spark.range(0).write.parquet(str(tmp_path / "source"), mode="overwrite")
    assert checkpointed_df.count() == 3
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )


def test_configure_preserves_caller_settings(spark):
    caller_session = spark.newSession()
    caller_session.conf.set(SKEW_SETTING, "false")
    caller_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.configure(caller_session)
    assert caller_session.conf.get(SKEW_SETTING) == "false"
    assert (
        caller_session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold") == "-1"
    )


def test_inputs_use_isolated_session_with_caller_settings(spark, empty_shop):
    caller_session = spark.newSession()
    caller_session.conf.set("spark.sql.shuffle.partitions", "5")
    original_conf = caller_session.conf.getAll
    isolated_session = Inputs(caller_session, empty_shop).ratings.sparkSession
    assert (
        isolated_session.conf.get(SKEW_SETTING),
        isolated_session.conf.get("spark.sql.shuffle.partitions"),
    ) == ("true", "5")
    assert caller_session.conf.getAll == original_conf


def test_iterating_over_does_not_leak_cache_or_settings(spark):
    with session.iterating_over(spark.range(3)) as df:
        assert df.is_cached
        assert df.sparkSession.conf.get(CLEANUP_SETTING) == "true"
        assert spark.conf.get(CLEANUP_SETTING, None) is None
    assert not df.is_cached
    assert spark.conf.get(CLEANUP_SETTING, None) is None


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert session.run_in_parallel(
        spark, spark.range(2).count, spark.range(1).count
    ) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, spark.range(1).count, lambda: 1 / 0)
