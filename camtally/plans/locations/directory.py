"""Maintain the location lookup table by applying inserts, renames and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from camtally.model import EFFECTIVE, LOCATION, LOCATION_NAME, REMOVED, UPDATE
from camtally.operators.dedup import max_row_per_key
from camtally.operators.joins import join_on
from camtally.operators.names import location_names
from camtally.sources.batch_log import new_label
from camtally.sources.ledger import FileLedger
from camtally.sources.sinks import resolve_output_folder
from camtally.sources.tables import read_table, require_schema, table_path
from camtally.sources.upsert_table import UpsertTable

_SCHEMA = (
    f"{LOCATION} bigint, {LOCATION_NAME} string, {REMOVED} boolean, "
    f"{EFFECTIVE} bigint, {UPDATE} bigint"
)


class LocationDirectory:
    """A persistent table of the current name for each location id.

    Each row stores the version of its latest update, and deletes are kept as tombstones. Updates
    are therefore idempotent and can safely arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, _SCHEMA, [LOCATION])

    def start_from(self, locations: DataFrame) -> None:
        """Load the initial snapshot, unless the table is already initialised."""
        if not self.table.labels():
            null_bigint = lit(None).cast("bigint")
            defaults = {
                REMOVED: lit(False),
                EFFECTIVE: null_bigint,
                UPDATE: null_bigint,
            }
            self.table.upsert(location_names(locations).withColumns(defaults), "start")

    def apply(self, updates: DataFrame) -> None:
        """Upsert each id's latest update by (effective time, update id), skipping stale ones."""
        require_schema(updates, _SCHEMA)
        version = struct(EFFECTIVE, UPDATE)
        stored_version = col("known")
        latest = max_row_per_key(updates, [LOCATION], [EFFECTIVE, UPDATE])
        stored = self.table.read().select(LOCATION, version.alias("known"))
        changes = join_on(latest, stored, [LOCATION], "left").where(
            stored_version.isNull() | (version > stored_version)
        )
        self.table.upsert(changes, new_label("updates"))

    def names(self) -> DataFrame:
        """Return the id and current name of every location that is not deleted."""
        return self.table.read().where(~col(REMOVED)).select(LOCATION, LOCATION_NAME)


def build_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the location lookup table and merge all updates into it, keeping the latest per id."""
    output_dir = resolve_output_folder(spark, output, data_dir)
    FileLedger(
        spark, output_dir, table_path(data_dir, "geo_locations")
    ).require_unchanged()
    directory = LocationDirectory(spark, output_dir)
    directory.start_from(read_table(spark, data_dir, "geo_locations"))
    directory.apply(read_table(spark, data_dir, "location_updates"))
    return directory.names()
