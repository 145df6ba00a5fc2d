"""Synthetic data parameters: ID ranges, names, cardinalities and event rate."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from camtally.model import CAMERA, ITEM, LOCATION

# Number of distinct values per column.
POOL_SIZES = {LOCATION: 100, CAMERA: 500, ITEM: 40}

# A feed starts on 1 January 2024 UTC, and its rows are from one to just under five seconds apart.
FEED_START_MS = 1_704_067_200_000
MIN_GAP_MS = 1_000
MAX_GAP_MS = 4_999

DUPLICATE_RATIO = 0.2


@dataclass(frozen=True)
class IdRange:
    """The half-open ID range [`first`, `end`). IDs continue past `end` if it is too small."""

    first: int
    end: int

    def evenly(self, index: Column, count: int) -> Column:
        """Return the ID at the zero-based `index` among `count` evenly spaced ascending IDs."""
        stride = max(1, (self.end - self.first) // max(count, 1))
        return self.first + index * stride


# Location IDs have ten digits.
LOCATION_IDS = IdRange(1_000_000_000, 9_999_999_999)


def placeholder_name(prefix: str, index: Column) -> Column:
    """Build a placeholder name such as `location_7`."""
    return concat(lit(f"{prefix}_"), index.cast("string"))
