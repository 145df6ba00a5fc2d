"""Streaming deduplication of detections, with either unbounded state or a one-hour TTL."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, min_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from camtally.functions.epoch import HOUR_MS, time_bucket_index
from camtally.functions.validity import is_valid
from camtally.model import (
    DELIVERY,
    DETECTION,
    DETECTION_COLUMNS,
    DETECTION_SCHEMA,
    INBOX_SCHEMA,
    RECEIVED,
)
from camtally.sources.batch_log import BatchLog
from camtally.sources.ledger import FileLedger, InputChangedError
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import table_path
from camtally.sources.workspace import checkpoint_measured
from camtally.streaming.job import StreamJob, batch_label

_LAST_RECEIVED = "last_received"
_OUTPUT_SCHEMA = f"{DELIVERY} bigint, {RECEIVED} bigint, {DETECTION_SCHEMA}"


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key in a stream.

    Streaming deduplication has no map-side combine, so all rows of a hot key would be shuffled to
    one task. To limit this skew, each input Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "_at", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


class DetectionDeduplicator(StreamJob):
    """Appends the first row received for each detection ID. State never expires."""

    input_schema = DETECTION_SCHEMA

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = deduplicate_stream(stream_df, [DETECTION])
        return deduplicated_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/detections"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(DETECTION_SCHEMA).parquet(
            f"{self.folder}/detections"
        )


class ResendFilter(StreamJob):
    """Appends each valid delivery unless its detection ID was received within the last `ttl_ms`.

    Deliveries must arrive in receipt-time order. A suppressed resend refreshes its ID's TTL,
    which Spark's `dropDuplicatesWithinWatermark` would not do. IDs seen in the last `ttl_ms` are
    therefore carried between micro-batches in a state table, and older IDs are evicted.

    A delivery received in the latest millisecond can still be superseded by one with a lower
    delivery number. It stays pending in `passed/latest`, which each micro-batch overwrites, until
    the latest receipt time advances.
    """

    input_schema = INBOX_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, ttl_ms: int = HOUR_MS):
        super().__init__(spark, folder)
        self._memory_ms = ttl_ms
        self._latest_folder = f"{folder}/passed/latest"
        self.passed = BatchLog(spark, f"{folder}/passed", _OUTPUT_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.where(is_valid()).writeStream.foreachBatch(self._filter)

    def result(self) -> DataFrame:
        finalized_df = self.passed.read(self.passed.labels())
        if not self.passed.labels():
            return finalized_df
        return finalized_df.union(
            self.spark.read.schema(_OUTPUT_SCHEMA).parquet(self._latest_folder)
        )

    def replay(self, table: str, num_batches: int = 3) -> DataFrame:
        """Split the table's new files into consecutive receipt-time ranges and process each one.

        Fails if a file has deliveries older than those already ingested, because the state needed
        to deduplicate them has been evicted.
        """
        self._read_stored(table)
        ledger = FileLedger(self.spark, self.folder, table)
        if self._landed.labels():
            self.catch_up(self._landing)
        for load_label in ledger.loads():
            if f"{load_label}-rest" not in self._landed.labels():
                self._land_in_order(ledger.read(load_label), load_label, num_batches)
        return self.result()

    def remembered_after(self, batch_id: int) -> DataFrame:
        """Return the IDs and last receipt times in state after one of the two latest batches."""
        return self._memory(batch_id).drop("first")

    def _land_in_order(self, df: DataFrame, load_label: str, num_batches: int) -> None:
        """Stage and process a load one receipt-time range at a time.

        Each label records the end of its range, so an interrupted run can resume from there.
        """
        received = col(RECEIVED)
        prefix = f"{load_label}-before"
        labels = self._landed.labels()
        range_ends = (
            int(label.removeprefix(prefix))
            for label in labels
            if label.startswith(prefix)
        )
        min_received, max_received = df.agg(F.min(received), F.max(received)).first()
        earlier_loads = self._landed.read(
            [label for label in labels if label.endswith("-rest")]
        )
        if not earlier_loads.where(received > lit(min_received)).isEmpty():
            raise InputChangedError(
                f"deliveries received at {min_received} have come after later ones"
            )
        min_received = min_received or 0
        max_received = max_received or 0
        range_ms = (max_received - min_received) // num_batches + 1
        for start in range(
            max(range_ends, default=min_received), max_received + 1, range_ms
        ):
            end = start + range_ms
            label = f"{prefix}{end}" if end <= max_received else f"{load_label}-rest"
            self._landed.append(df.where(received.between(start, end - 1)), label)
            self.catch_up(self._landing)

    def _memory(self, batch_id: int) -> DataFrame:
        schema = f"{DETECTION} bigint, first struct<{_OUTPUT_SCHEMA}>, {_LAST_RECEIVED} bigint"
        return self.spark.read.schema(schema).parquet(self._memory_folder(batch_id))

    def _memory_folder(self, batch_id: int) -> str:
        """Return the state folder for a batch, alternating between two folders.

        Only the latest batch is ever retried, so its input state is always intact.
        """
        return f"{self.folder}/memory/{batch_id % 2}"

    def _filter(self, batch_df: DataFrame, batch_id: int) -> None:
        first_row = col("first")
        last_received = col(_LAST_RECEIVED)
        window = Window.partitionBy(DETECTION).orderBy(first_row[RECEIVED])
        gap_ms = first_row[RECEIVED] - lag(last_received).over(window)
        flags = {
            "passes": coalesce(gap_ms > self._memory_ms, first_row.isNotNull()),
            "is_last": lead(last_received).over(window).isNull(),
        }
        flagged_df = self._bursts(batch_df, batch_id).withColumns(flags)
        history_df, max_received = checkpoint_measured(flagged_df, F.max(last_received))

        is_pending = col("passes") & (first_row[RECEIVED] == lit(max_received))
        publish(history_df.where(is_pending).select("first.*"), self._latest_folder)
        finalized_df = history_df.where(col("passes") & ~is_pending).select("first.*")
        self.passed.append(finalized_df, batch_label(batch_id))
        unexpired_df = history_df.where(
            col("is_last") & (lit(max_received) - last_received <= self._memory_ms)
        )
        state_df = unexpired_df.select(
            DETECTION, when(is_pending, first_row).alias("first"), last_received
        )
        publish(state_df, self._memory_folder(batch_id))

    def _bursts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the first row and last receipt time per ID and time bucket.

        Only the first row of a bucket can be emitted. Pending rows are re-evaluated. Other IDs in
        state have a null first row, so they sort first.
        """
        row_struct = struct(DELIVERY, RECEIVED, *DETECTION_COLUMNS).alias("first")
        candidates_df = batch_df.select(
            DETECTION, row_struct, col(RECEIVED).alias(_LAST_RECEIVED)
        )
        if batch_id > 0:
            candidates_df = candidates_df.unionByName(self._memory(batch_id - 1))
        arrival_order = struct(f"first.{RECEIVED}", f"first.{DELIVERY}")
        aggregated_df = candidates_df.groupBy(
            DETECTION, time_bucket_index(f"first.{RECEIVED}", self._memory_ms)
        ).agg(
            min_by("first", arrival_order).alias("first"),
            F.max(_LAST_RECEIVED).alias(_LAST_RECEIVED),
        )
        return aggregated_df.select(DETECTION, "first", _LAST_RECEIVED)


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the detections, deduplicating by detection ID."""
    job = DetectionDeduplicator(spark, resolve_output_folder(spark, output, data_dir))
    return job.replay(table_path(data_dir, "detections"))


def stream_dedup_recent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the inbox, suppressing resends with a one-hour TTL per detection ID."""
    job = ResendFilter(spark, resolve_output_folder(spark, output, data_dir))
    return job.replay(table_path(data_dir, "detection_inbox"))
