"""Streaming top pairs report, updated incrementally as deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from camtally.functions.validity import is_valid
from camtally.model import (
    COUNT,
    INBOX_SCHEMA,
    ITEM,
    LOCATION,
    LOCATION_NAME,
    PAIR,
    RANK,
)
from camtally.operators.joins import join_on
from camtally.operators.names import with_location_names_bounded
from camtally.operators.ranking import count_desc_order, top_n_per_group
from camtally.plans.inbox.store import COUNT_CHANGE, RunningCounts
from camtally.sources.batch_log import BatchLog
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_table, table_path
from camtally.streaming.job import StreamJob, batch_label

_REPORT_SCHEMA = f"{LOCATION_NAME} string, {RANK} int, {ITEM} string, {COUNT} bigint"
_TOP_PAIRS_SCHEMA = f"{LOCATION} bigint, {ITEM} string, {COUNT} bigint, {RANK} int"


class LiveReport(StreamJob):
    """Overwrites the report in `folder`/report after each micro-batch.

    A late row can supersede the row previously counted for its id. The running counts then
    retract the old row, so the report always matches the result of a batch run.
    """

    input_schema = INBOX_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: DataFrame,
        top_x: int = 25,
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self._locations = locations
        self._top_x = top_x
        self.counts = RunningCounts(spark, folder, buckets=buckets)
        self._leaders = BatchLog(
            spark, f"{folder}/leaders-{max(top_x, 0)}", _TOP_PAIRS_SCHEMA
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.where(is_valid()).writeStream.foreachBatch(self._refresh)

    def result(self) -> DataFrame:
        return self.spark.read.schema(_REPORT_SCHEMA).parquet(f"{self.folder}/report")

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        self.counts.apply(batch_df, label)
        candidates = self._contenders(label, batch_label(batch_id - 1))
        self._leaders.append(
            top_n_per_group(candidates, count_desc_order(*PAIR), self._top_x), label
        )
        enriched = with_location_names_bounded(
            self._leaders.read([label]), self._locations, self._top_x
        )
        report = enriched.orderBy(RANK).select(LOCATION_NAME, RANK, ITEM, COUNT)
        publish(report, f"{self.folder}/report")

    def _contenders(self, label: str, previous_label: str) -> DataFrame:
        """Return the candidates for ranking: the previous top pairs and the changed pairs.

        Fall back to all pairs if there is no previous ranking or a top pair's count decreased.
        """
        if previous_label not in self._leaders.labels():
            return self.counts.current()
        top_pairs = self._leaders.read([previous_label]).drop(RANK)
        changed = self.counts.changed_by(label)
        decreased = join_on(
            changed.where(col(COUNT_CHANGE) < 0),
            top_pairs.select(*PAIR),
            PAIR,
            "left_semi",
        )
        if not decreased.isEmpty():
            return self.counts.current()
        candidates = top_pairs.unionByName(changed.drop(COUNT_CHANGE)).where(
            col(COUNT) > 0
        )
        return candidates.groupBy(*PAIR).agg(F.max(COUNT).alias(COUNT))


def stream_top_items_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_x: int = 25,
    buckets: int | None = None,
) -> DataFrame:
    """Stream the inbox and return the last published report."""
    locations = read_table(spark, data_dir, "geo_locations")
    job = LiveReport(
        spark, resolve_output_folder(spark, output, data_dir), locations, top_x, buckets
    )
    return job.replay(table_path(data_dir, "detection_inbox"))
