"""Merge deliveries into the stored detections and their counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when

from camtally.functions.validity import is_valid
from camtally.model import BATCH, DETECTION, DETECTION_COLUMNS
from camtally.plans.inbox.store import (
    FIRST_LOAD,
    LAST_LOAD,
    INITIAL_LOAD,
    DetectionStore,
    RunningCounts,
)
from camtally.sources.batch_log import new_label
from camtally.sources.ledger import FileLedger
from camtally.sources.sinks import resolve_output_folder
from camtally.sources.tables import read_detections, read_table, table_path


def merge_deliveries(store: DetectionStore, inbox: DataFrame) -> DataFrame:
    """Upsert the valid deliveries and return the stored rows for their detection IDs.

    `action` is relative to the store's initial load, so it does not depend on how the deliveries
    were batched or how many times they were merged.
    """
    valid_rows = inbox.where(is_valid())
    with store.table.prefetching(valid_rows.select(DETECTION)):
        store.merge(valid_rows, new_label("inbox"))
        stored_rows = store.table.lookup(valid_rows.select(DETECTION))
    action = (
        when(col(FIRST_LOAD) != INITIAL_LOAD, "inserted")
        .when(col(LAST_LOAD) != INITIAL_LOAD, "replaced")
        .otherwise("unchanged")
    )
    return stored_rows.select(*DETECTION_COLUMNS, action.alias("action"))


def apply_batches(counts: RunningCounts, inbox: DataFrame) -> DataFrame:
    """Apply the inbox's daily batches in ascending order and return the count changes per batch.

    Batches applied in an earlier run are included in the result but not reapplied.
    """
    batch_ids = sorted(
        batch_id for (batch_id,) in inbox.select(BATCH).distinct().collect()
    )
    valid_rows = inbox.where(is_valid())
    loads = {
        f"batch-{batch_id}": valid_rows.where(col(BATCH) == batch_id)
        for batch_id in batch_ids
    }
    counts.apply_all(loads)
    batch_id = replace(LAST_LOAD, lit("batch-")).cast("int")
    return counts.history(*loads).select(batch_id.alias(BATCH), "*").drop(LAST_LOAD)


def read_initial_detections(
    spark: SparkSession, folder: str, data_dir: str
) -> DataFrame:
    """Read the detections, failing if they changed since the state in `folder` was initialized."""
    FileLedger(spark, folder, table_path(data_dir, "detections")).require_unchanged()
    return read_detections(spark, data_dir)


def inbox_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the unique detections, then upsert the inbox's late rows and corrections."""
    folder = resolve_output_folder(spark, output, data_dir)
    store = DetectionStore(spark, folder, buckets=buckets)
    store.merge(read_initial_detections(spark, folder, data_dir), INITIAL_LOAD)
    return merge_deliveries(store, read_table(spark, data_dir, "detection_inbox"))


def incremental_pair_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Store the unique counts per pair, then update them incrementally with each inbox batch."""
    folder = resolve_output_folder(spark, output, data_dir)
    counts = RunningCounts(spark, folder, buckets=buckets)
    counts.apply(read_initial_detections(spark, folder, data_dir), INITIAL_LOAD)
    return apply_batches(counts, read_table(spark, data_dir, "detection_inbox"))
