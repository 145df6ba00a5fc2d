"""Persist intermediate results in the cluster's shared folder so they survive executor loss."""

import queue
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from camtally.session import is_single_machine, get_shuffle_partitions
from camtally.sources.buckets import read_bucketed, write_bucketed
from camtally.sources.folders import delete_on_exit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_EVENT_WAIT_SECONDS = 10


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting the checkpoint directory if unset.

    It must be configured on a cluster. Local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="camtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark)}/camtally/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate the lineage. Intended for reused aggregates."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measured(
    rows: DataFrame,
    metric: Column,
    persist_fn: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, Any]:
    """Persist `rows` with `persist_fn` and compute the aggregate `metric` in the same pass.

    The metric is delivered through a listener event, which an overloaded cluster may drop. On
    timeout, it is recomputed from the persisted rows.
    """
    observation = Observation()
    metric_queue = queue.SimpleQueue()
    stored_df = persist_fn(rows.observe(observation, metric.alias("measure")))
    threading.Thread(
        target=lambda: metric_queue.put(observation.get["measure"]), daemon=True
    ).start()
    try:
        return stored_df, metric_queue.get(timeout=_EVENT_WAIT_SECONDS)
    except queue.Empty:
        return stored_df, stored_df.agg(metric).first()[0]


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows`, and count them in the same pass."""
    return checkpoint_measured(rows, count("*"))


def materialize(rows: DataFrame, bucket_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table and read them back.

    Intended for large results: downstream reads get column pruning and accurate size statistics.
    The table is deleted when the application exits.

    Joins and aggregations on the `bucket_by` keys avoid shuffling the table. The write also avoids
    a shuffle if the rows were last grouped by these keys.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    if bucket_by:
        buckets = get_shuffle_partitions(spark)
        writer = rows.repartition(buckets, *bucket_by).write
        write_bucketed(spark, writer, folder, bucket_by, buckets)
        stored_df = read_bucketed(spark, rows.schema, folder, bucket_by, buckets)
    else:
        rows.write.parquet(folder)
        stored_df = spark.read.schema(rows.schema).parquet(folder)
    delete_on_exit(spark, folder)
    return stored_df
