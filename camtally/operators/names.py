"""Location name lookups that never drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from camtally.model import LOCATION, LOCATION_NAME
from camtally.operators.joins import Lookup, join_on
from camtally.session import fits_broadcast

_SMALL_ROW_LIMIT = 10_000


def location_names(locations: DataFrame) -> DataFrame:
    """Return one row per location id, taking the maximum non-null name for determinism."""
    return locations.groupBy(LOCATION).agg(F.max(LOCATION_NAME).alias(LOCATION_NAME))


def with_location_names(
    df: DataFrame, locations: DataFrame, per_location: int | None = None
) -> DataFrame:
    """Add the location name column, which is null for ids missing from `locations`.

    `per_location` is an upper bound on rows per location. A small bound, as in a top-N result,
    rules out skew and allows a plain join, so Spark can compute the names concurrently with `df`.
    """
    names = location_names(locations)
    if per_location is not None and per_location <= _SMALL_ROW_LIMIT:
        return join_on(df, names, [LOCATION], "left")
    return Lookup(names, [LOCATION]).attach(df)


def with_location_names_bounded(
    df: DataFrame, locations: DataFrame, max_rows: int
) -> DataFrame:
    """Add location names like `with_location_names`, for a `df` of at most `max_rows` rows.

    If `df` is small and `locations` is too large to broadcast, a broadcast semi join first filters
    `locations` to the ids in `df`, so only the matching names are shuffled.
    """
    if max_rows > _SMALL_ROW_LIMIT or fits_broadcast(locations):
        return with_location_names(df, locations, max_rows)
    matched = join_on(
        locations, broadcast(df.select(LOCATION)), [LOCATION], "left_semi"
    )
    return join_on(df, broadcast(location_names(matched)), [LOCATION], "left")
