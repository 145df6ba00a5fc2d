"""Validate deliveries and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from camtally.functions.validity import fault_count, first_validation_error, is_valid
from camtally.model import BATCH, DELIVERY, INBOX_SCHEMA
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_table, require_schema


def validate_deliveries(inbox: DataFrame, folder: str) -> DataFrame:
    """Write each row to `accepted` or `quarantine` in `folder` and return its validation outcome.

    Accepted rows are written unchanged. Quarantined rows include their most severe validation
    error and their error count. A schema mismatch fails before anything is written.
    """
    require_schema(inbox, INBOX_SCHEMA)
    result_cols = {"outcome": first_validation_error(), "fault_count": fault_count()}
    accepted = publish(inbox.where(is_valid()), f"{folder}/accepted")
    quarantined = publish(
        inbox.where(~is_valid()).withColumns(result_cols), f"{folder}/quarantine"
    )
    accepted_results = accepted.withColumns(
        {"outcome": lit("accepted"), "fault_count": lit(0)}
    )
    return accepted_results.unionByName(quarantined).select(
        DELIVERY, BATCH, *result_cols
    )


def inbox_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the inbox's valid rows and quarantine the rest with a rejection reason."""
    inbox = read_table(spark, data_dir, "detection_inbox")
    return validate_deliveries(inbox, resolve_output_folder(spark, output, data_dir))
