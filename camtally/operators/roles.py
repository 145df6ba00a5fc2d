"""Column configuration that lets the report run on any fact table and lookup table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from camtally.model import DETECTION, ITEM, LOCATION, LOCATION_NAME, RANK, TIME
from camtally.sources.tables import require_columns


@dataclass(frozen=True)
class ColumnRoles:
    """Input and output column mapping. Names are case-sensitive, and dots are treated literally.

    Fact rows are deduplicated by `detection`, keeping the row with the earliest `time`. If `time`
    is not set, the standard time column is used when the input has one.
    """

    detection: str = DETECTION
    item: str = ITEM
    location: str = LOCATION
    time: str | None = None
    lookup_key: str = LOCATION
    lookup_name: str = LOCATION_NAME
    report_name: str = LOCATION_NAME
    report_rank: str = RANK
    report_item: str = ITEM

    def __post_init__(self) -> None:
        names = (self.report_name, self.report_rank, self.report_item)
        if len({name.lower() for name in names}) < len(names):
            raise ValueError(f"the report's column names must differ: {names}")

    def bind_facts(self, facts: DataFrame) -> DataFrame:
        """Select the fact columns the report needs and rename them to their standard names."""
        column_mapping = {
            DETECTION: self.detection,
            LOCATION: self.location,
            ITEM: self.item,
        }
        if self.time is not None or TIME in facts.columns:
            column_mapping[TIME] = self.time or TIME
        return _select_as(facts, column_mapping)

    def bind_lookup(self, lookup: DataFrame) -> DataFrame:
        """Select the lookup's key and name columns and rename them to their standard names."""
        return _select_as(
            lookup, {LOCATION: self.lookup_key, LOCATION_NAME: self.lookup_name}
        )

    def report_columns(self) -> list[Column]:
        """Return the report's output columns: name (string), rank (integer) and item (string)."""
        return [
            col(LOCATION_NAME).cast("string").alias(self.report_name),
            col(RANK).alias(self.report_rank),
            col(ITEM).cast("string").alias(self.report_item),
        ]


STANDARD_ROLES = ColumnRoles()


def _select_as(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    require_columns(df, column_mapping.values())
    quoted = (
        "`" + source.replace("`", "``") + "`" for source in column_mapping.values()
    )
    return df.select(*quoted).toDF(*column_mapping)
