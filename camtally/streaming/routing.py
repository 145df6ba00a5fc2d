"""Route incoming deliveries by validity and lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from camtally.functions.epoch import HOUR_MS
from camtally.functions.validity import is_valid
from camtally.model import DELIVERY, INBOX_SCHEMA, LOCATION_NAME, RECEIVED, TIME
from camtally.operators.names import with_location_names
from camtally.sources.sinks import resolve_output_folder
from camtally.sources.tables import read_table, table_path
from camtally.streaming.job import StreamJob

_ROUTED_SCHEMA = (
    f"{INBOX_SCHEMA}, {LOCATION_NAME} string, delay_ms bigint, route string"
)


class InboxRouter(StreamJob):
    """Appends deliveries, with location name and delay, to a Parquet sink partitioned by route."""

    input_schema = INBOX_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: DataFrame,
        late_threshold_ms: int = HOUR_MS,
    ):
        super().__init__(spark, folder)
        self._locations = locations
        self._late_after_ms = late_threshold_ms

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        delay = col(RECEIVED) - col(TIME)
        route = (
            when(~is_valid(), "rejected")
            .when(delay < 0, "clock_ahead")
            .when(delay > self._late_after_ms, "late")
            .otherwise("on_time")
        )
        enriched = with_location_names(stream_df, self._locations)
        routed = enriched.withColumns({"delay_ms": delay, "route": route})
        writer = routed.writeStream.format("parquet").partitionBy("route")
        return writer.option("path", f"{self.folder}/routes")

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ROUTED_SCHEMA).parquet(f"{self.folder}/routes")


def stream_inbox_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the inbox into one partition per route and return each delivery's route."""
    locations = read_table(spark, data_dir, "geo_locations")
    job = InboxRouter(spark, resolve_output_folder(spark, output, data_dir), locations)
    routed = job.replay(table_path(data_dir, "detection_inbox"))
    return routed.select(DELIVERY, "route", "delay_ms", LOCATION_NAME)
