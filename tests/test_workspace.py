"""Tests for scratch directories, materialization metrics and reporting."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyforge import reporting, workspace
from tallyforge.session import configured


def make_stub_session(master, checkpoint_dir):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        workspace.get_shared_folder(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", None))


def test_scratch_scope_deletes_only_dirs_created_in_scope(spark):
    def create_scratch_dir():
        return Path(
            workspace.create_scratch_folder(spark, "test").removeprefix("file:")
        )

    existing_dir = create_scratch_dir()
    with workspace.scratch_scope():
        scoped_dir = create_scratch_dir()
        assert scoped_dir.exists()
    assert (
        existing_dir.exists(),
        scoped_dir.exists(),
        create_scratch_dir().exists(),
    ) == (True, False, True)


def test_report_writes_all_rows_and_truncates_log_message(spark, caplog, tmp_path):
    findings_df = spark.range(1000).selectExpr("repeat('x', 9999) AS text")
    with configured(spark, {reporting.REPORT_DIR_CONF_KEY: tmp_path}):
        reporting.report(findings_df.limit(0), "long", "Nothing")
        reporting.report(findings_df, "long", "Long rows")
    assert (
        spark.read.parquet(f"{tmp_path}/long").filter("length(text) = 9999").count()
        == 1000
    )
    (message,) = caplog.messages
    assert message.startswith("Long rows (1000 in all)")
    assert len(message) < 6000


@pytest.mark.parametrize("event_is_lost", [False, True])
def test_materialize_returns_metrics_even_if_observation_event_is_lost(
    spark, monkeypatch, event_is_lost
):
    if event_is_lost:
        monkeypatch.setattr(workspace, "EVENT_WAIT_SECONDS", 0.01)
        monkeypatch.setattr(
            workspace.Observation, "get", property(lambda _: time.sleep(1))
        )
    for row_count, expected in ((4, [4, 3]), (0, [0, None])):
        materialized_df, metrics = workspace.materialize_with_metrics(
            spark.range(row_count), count("*"), F.max("id")
        )
        assert metrics == expected and materialized_df.count() == row_count
