"""Tests for checkpoint directories, materialized intermediate results and observed metrics."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import Observation

from camtally.sources.workspace import checkpoint_and_count, materialize, shared_folder
from tests.support import (
    create_df,
    sort_rows,
    explain_plan,
    collect_sorted,
    session_without_checkpoints,
)


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_without_checkpoints("yarn"))
    assert (
        shared_folder(session_without_checkpoints("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_local_mode_falls_back_to_temp_dir():
    session = session_without_checkpoints("local[2]")
    checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_metric_is_recomputed_when_observation_event_is_dropped(spark, monkeypatch):
    unset_event = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: unset_event.wait()))
    monkeypatch.setattr("camtally.sources.workspace._EVENT_WAIT_SECONDS", 0.1)
    checkpointed_df, count = checkpoint_and_count(spark.range(7))
    assert count == checkpointed_df.count() == 7


@pytest.mark.parametrize(
    "rows", [[], [(1, "cat"), (1, "cat"), (None, "dog"), (2, None)]]
)
def test_bucketed_materialization_preserves_rows_and_groups_without_shuffle(
    spark, rows
):
    bucketed_df = materialize(
        create_df(spark, rows, "key bigint, item string"), bucket_by=["key"]
    )
    assert collect_sorted(bucketed_df) == sort_rows(rows)
    assert "Exchange" not in explain_plan(bucketed_df.groupBy("key").count())
