"""Tests for stored tables, saved models and scratch storage, including their state after an interruption."""

import os
from pathlib import Path
from unittest import mock

import pytest

from flickfactor.operators.model import AlsSettings, FactorModel
from flickfactor.sources import scratch
from flickfactor.stores.journal import VersionLog
from flickfactor.stores.stages import StageRunner
from tests.support import configured, make_df

COUNTS_SCHEMA = "key bigint, n bigint"


def make_model(spark, factor_value: float, **settings) -> FactorModel:
    users = make_df(
        spark,
        [(2**40, 1, [factor_value])],
        "user_id bigint, n_train bigint, factors array<float>",
    )
    return FactorModel(
        users,
        users.withColumnRenamed("user_id", "movie_id"),
        AlsSettings(rank=1, **settings),
    )


def test_version_log_reads_latest_version_and_rejects_conflicting_write(
    spark, tmp_path
):
    writer = VersionLog(spark, str(tmp_path))
    for version in range(1, 12):
        writer.record(version, {"number": version})
        assert VersionLog(spark, str(tmp_path)).entry() == {"number": version}
    with pytest.raises(FileExistsError):
        VersionLog(spark, str(tmp_path)).record(11, {"number": -1})
    assert writer.entry() == {"number": 11}


def test_stage_results_are_cached_per_run(spark, tmp_path):
    assert StageRunner(spark, str(tmp_path), "run").value("stage", lambda: 1) == 1
    assert StageRunner(spark, str(tmp_path), "run").value("stage", lambda: 2) == 1
    assert StageRunner(spark, str(tmp_path), "other run").value("stage", lambda: 3) == 3


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone else's").touch()
    settings = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        scratch.CHECKPOINT_SETTING: tmp_path,
    }
    with configured(spark, settings):
        unscoped_df = scratch.materialize(spark.range(3), "lasting")
        with scratch.scratch_scope(spark):
            scoped_path = Path(scratch.scratch_path(spark, "passing"))
            spark.range(3).write.parquet(str(scoped_path))
    assert scoped_path.is_relative_to(tmp_path)
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3
    assert (tmp_path / "someone else's").exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(mock.Mock(conf={}, sparkContext=spark_context))
