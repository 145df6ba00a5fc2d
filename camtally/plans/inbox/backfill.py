"""Backfill daily reports for only the dates affected by late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from camtally.functions.validity import is_valid
from camtally.model import COUNT, DATE, ITEM, LOCATION, RANK
from camtally.plans.inbox.merge import read_initial_detections
from camtally.plans.inbox.store import LAST_LOAD, INITIAL_LOAD, RunningCounts
from camtally.plans.reports.daily import rank_daily_pairs
from camtally.sources.batch_log import new_label
from camtally.sources.sinks import resolve_output_folder, publish, replace_partitions
from camtally.sources.tables import read_table
from camtally.sources.upsert_table import UpsertTable
from camtally.sources.workspace import checkpoint

_REPORT_SCHEMA = (
    f"{RANK} int, {LOCATION} bigint, {ITEM} string, {COUNT} bigint, {DATE} date"
)


class DailyReports:
    """Date-partitioned reports in `folder`/reports, updated as loads are applied.

    A log records the last load that rewrote each date's report. A load is logged only after its
    reports are written, so retrying an interrupted run rewrites the same reports.
    """

    def __init__(
        self, spark: SparkSession, folder: str, top_x: int = 25, buckets: int = 0
    ):
        self._spark = spark
        self._reports_folder = f"{folder}/reports"
        self._top_x = top_x
        self.counts = RunningCounts(spark, folder, daily=True, buckets=buckets)
        self.log = UpsertTable(
            spark, f"{folder}/log", f"{DATE} date, {LAST_LOAD} string", [DATE]
        )

    def apply(self, detections: DataFrame, load_id: str) -> None:
        """Apply a load of valid detections and rewrite reports for dates whose counts changed."""
        self.counts.apply(detections, load_id)
        logged_loads = set(self.log.labels())
        for applied_load in self.counts.applied_loads():
            if applied_load not in logged_loads:
                dates = checkpoint(
                    self.counts.changed_by(applied_load).select(DATE).distinct()
                )
                self._rewrite(dates)
                self.log.upsert(
                    dates.withColumn(LAST_LOAD, lit(applied_load)), applied_load
                )

    def read(self) -> DataFrame:
        """Read the reports for all dates."""
        reports = self._spark.read.schema(_REPORT_SCHEMA).parquet(self._reports_folder)
        return reports.select(DATE, RANK, LOCATION, ITEM, COUNT)

    def revised(self) -> DataFrame:
        """Return the reports added or rewritten since the initial load."""
        dates = self.log.read().where(col(LAST_LOAD) != INITIAL_LOAD)
        return self.read().join(dates, DATE, "left_semi")

    def _rewrite(self, dates: DataFrame) -> None:
        """Overwrite the reports for `dates`. Dates with no detections get an empty partition."""
        reports = checkpoint(rank_daily_pairs(self.counts.current(dates), self._top_x))
        replace_partitions(reports, self._reports_folder, DATE)
        empty_dates = dates.subtract(reports.select(DATE)).select(
            col(DATE).cast("string")
        )
        for (day,) in empty_dates.collect():
            publish(reports.drop(DATE).limit(0), f"{self._reports_folder}/{DATE}={day}")


def daily_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_x: int = 25,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the daily reports, then backfill and return those affected by the inbox."""
    folder = resolve_output_folder(spark, output, data_dir)
    reports = DailyReports(spark, folder, top_x, buckets)
    reports.apply(read_initial_detections(spark, folder, data_dir), INITIAL_LOAD)
    inbox = read_table(spark, data_dir, "detection_inbox")
    reports.apply(inbox.where(is_valid()), new_label("inbox"))
    return reports.revised()
