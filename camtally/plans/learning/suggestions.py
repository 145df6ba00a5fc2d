"""Predict a detection's item from its location, camera and time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    struct,
    when,
)

from camtally.functions.epoch import DAY_MS, PARTS_OF_DAY, midnight_ms, part_of_day
from camtally.model import CAMERA, DETECTION, ITEM, LOCATION, PAIR, TIME
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.joins import Lookup
from camtally.operators.ranking import most_frequent_values
from camtally.sources.tables import read_detections
from camtally.sources.workspace import checkpoint, materialize

HOLDOUT_START_DATE = date(2024, 1, 22)

# Weight of a row in the latest training week. Decays by 1 per week of age, to a minimum of 1.
_NEWEST_WEIGHT = 4
# Prior strength: the weight at which a camera counts as much as its location's item distribution.
_LOCATION_PRIOR = 60
# Prior strength: the expected weight at which an item's daypart lift is shrunk halfway towards 1.
_DAYPART_PRIOR = 150

_DAYPART_COLUMNS = [f"part_{index}" for index in range(PARTS_OF_DAY)]


class ItemSuggester:
    """A count-based model trained on deduplicated, labelled detections before `cutoff_ms`.

    An item's score is its weighted count at the camera, smoothed towards its share at the
    location, times its daypart lift. Unseen cameras fall back to the location's top item, and
    unseen locations to the most frequent item overall. The model is stored as two lookup tables.
    """

    def __init__(self, training: DataFrame, cutoff_ms: int):
        age_weeks = floor((cutoff_ms - 1 - col(TIME)) / (7 * DAY_MS))
        weight = greatest(_NEWEST_WEIGHT - age_weeks, lit(1))
        weighted = training.withColumns(
            {
                daypart: when(part_of_day(TIME) == index, weight).otherwise(0)
                for index, daypart in enumerate(_DAYPART_COLUMNS)
            }
        ).withColumn("weight", weight)
        camera_weights = checkpoint(_sum_weights(weighted, CAMERA, *PAIR))
        pair_stats = Lookup(
            _shares_and_lifts(checkpoint(_sum_weights(camera_weights, *PAIR))), PAIR
        )

        prior = _LOCATION_PRIOR * col("share")
        self._by_camera = _build_top_item_lookup(
            pair_stats.attach(camera_weights),
            [LOCATION, CAMERA],
            col("weight") + prior,
            "by_camera",
        )
        self._by_location = _build_top_item_lookup(
            pair_stats.rows, [LOCATION], prior, "by_location"
        )
        self._overall = most_frequent_values(
            camera_weights, ITEM, 1, weight="weight"
        ).scalar()

    def suggest(self, detections: DataFrame) -> DataFrame:
        """Add a `predicted_item` column, ignoring any existing item values."""
        candidates = self._by_location.attach(
            self._by_camera.attach(detections), like=detections
        )
        daypart = part_of_day(TIME)
        best = least(get("by_camera", daypart), get("by_location", daypart))
        predicted = coalesce(best[ITEM], self._overall)
        return candidates.select(*detections.columns, predicted.alias("predicted_item"))


def _sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("weight", *_DAYPART_COLUMNS))
    )


def _shares_and_lifts(pair_weights: DataFrame) -> DataFrame:
    """Compute each item's share of its location's weight and its lift per daypart.

    Lift is relative to the daypart distribution of the item's locations, because location-wide
    traffic patterns do not help distinguish between items at that location.
    """
    totals = _sum_weights(pair_weights, LOCATION)
    totals = totals.select(LOCATION, struct("weight", *_DAYPART_COLUMNS).alias("all"))
    shares = Lookup(totals, [LOCATION]).attach(pair_weights)
    shares = shares.withColumn("share", col("weight") / col("all.weight"))

    def compute_lift(daypart: str) -> Column:
        expected = F.sum(col("share") * col("all")[daypart])
        return F.round(
            (F.sum(daypart) + _DAYPART_PRIOR) / (expected + _DAYPART_PRIOR), 6
        )

    lifts = Lookup(
        shares.groupBy(ITEM).agg(
            array(*map(compute_lift, _DAYPART_COLUMNS)).alias("lifts")
        ),
        [ITEM],
    )
    return lifts.attach(shares.select(*PAIR, "share"), like=pair_weights)


def _build_top_item_lookup(
    candidates: DataFrame, keys: list[str], base_score: Column, output_col: str
) -> Lookup:
    """Build a lookup of the top item per key and daypart, as (negated score, item) structs."""
    top_items = (
        F.min(struct((-base_score * col("lifts")[daypart]).alias("cost"), ITEM))
        for daypart in range(PARTS_OF_DAY)
    )
    return Lookup(
        candidates.groupBy(*keys).agg(array(*top_items).alias(output_col)), keys
    )


def suggest_items(detections: DataFrame, holdout_start: date) -> DataFrame:
    """Predict items for unique detections that are unlabelled or on or after `holdout_start`.

    These rows are excluded from training, so the labelled ones form a holdout set.
    """
    deduped = materialize(deduplicate_detections(detections))
    is_training = col(ITEM).isNotNull() & (col(TIME) < midnight_ms(holdout_start))
    suggester = ItemSuggester(deduped.where(is_training), midnight_ms(holdout_start))
    return suggester.suggest(deduped.where(~is_training)).select(
        DETECTION, ITEM, "predicted_item"
    )


def missing_item_prediction(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train the item model and run it on unlabelled and holdout detections."""
    return suggest_items(read_detections(spark, data_dir), holdout_start)
