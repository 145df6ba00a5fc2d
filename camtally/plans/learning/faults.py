"""Detect camera faults by comparing recent activity with each camera's history and the fleet.

All scores are z-scores, so they are comparable across fault types and across low- and high-volume
cameras. Detections are bursty and strongly correlated, so sample size is measured in effective
hours of activity instead of rows.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    least,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from camtally.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    part_of_day,
    time_bucket_index,
    time_bucket_start,
)
from camtally.functions.surprise import chi_square_z_score, proportion_z_score
from camtally.model import (
    CAMERA,
    CAMERA_NAME,
    COUNT,
    ITEM,
    LOCATION,
    REGISTERED_CAMERA,
    TIME,
)
from camtally.operators.counting import count_by
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.joins import Lookup
from camtally.operators.ranking import most_frequent_agg
from camtally.sources.tables import read_detections, read_table
from camtally.sources.workspace import checkpoint

ALERT_THRESHOLD = 3.5

# Timestamps further than this outside the feed's active period are treated as clock errors.
_CLOCK_TOLERANCE_MS = 30 * DAY_MS
# Share of outlier locations or timestamps tolerated for a healthy camera.
_OUTLIER_SHARE = 0.05
# Minimum share of a single label for a camera to be considered stuck.
_STUCK_SHARE = 0.6
# Lower bound on fleet dispersion, so tiny deviations in a very stable fleet do not trigger alerts.
_MIN_DISPERSION = 0.25

_EARLIER = "earlier"
_RECENT = "recent"
_OFF_CLOCK = "off_clock"
_PERIODS = (_EARLIER, _RECENT, _OFF_CLOCK)
_HOUR, _PART = "hour", "part_of_day"


def score_cameras(
    detections: DataFrame, cameras: DataFrame, recent_days: int = 7
) -> DataFrame:
    """Score each reporting or registered camera on seven fault types and identify the most likely.

    silent: it is registered but has no detections after deduplication. Always triggers an alert.
    moved: it reports from outside its registered location (falling back to its earlier location).
    stuck: one label's share is far higher than before, or than is typical for the fleet.
    clock: its timestamps fall far outside the feed's active period.
    quiet: it has fewer active hours than expected from its history and the fleet trend.
    mix, rhythm: its item or time-of-day distribution has drifted more than the fleet's.
    """
    features = checkpoint(
        _build_camera_features(_count_by_facet(detections, recent_days), cameras)
    )
    fleet = features.agg(
        percentile_approx("top_share", 0.5).alias("top_share"),
        try_divide(F.sum("earlier_hours"), F.sum("timed_hours")).alias("earlier_share"),
        greatest(percentile_approx("mix", 0.5), lit(_MIN_DISPERSION)).alias("mix"),
        greatest(percentile_approx("rhythm", 0.5), lit(_MIN_DISPERSION)).alias(
            "rhythm"
        ),
        percentile_approx("timed_hours", 0.5).alias("usual_hours"),
    ).first()

    sample_size = col("recent_evidence")
    valid_hours = col("timed_hours")
    all_hours = valid_hours + col("off_clock_hours")
    dominant_share = when(col("top_share") >= _STUCK_SHARE, col("top_share"))
    expected_share = (
        least("top_share_before", lit(fleet["top_share"])) + fleet["top_share"]
    ) / 2
    silent_score = max(math.sqrt(fleet["usual_hours"] or 0), ALERT_THRESHOLD)
    scores = {
        "silent": when(all_hours > 0, 0.0).otherwise(silent_score),
        "moved": proportion_z_score(col("away_share"), _OUTLIER_SHARE, sample_size),
        "stuck": proportion_z_score(dominant_share, expected_share, sample_size),
        "clock": proportion_z_score(
            try_divide("off_clock_hours", all_hours), _OUTLIER_SHARE, all_hours
        ),
        "quiet": proportion_z_score(
            try_divide("earlier_hours", valid_hours),
            fleet["earlier_share"],
            valid_hours,
        ),
        "mix": chi_square_z_score(col("mix") / fleet["mix"], col("mix_degrees")),
        "rhythm": chi_square_z_score(
            col("rhythm") / fleet["rhythm"], col("rhythm_degrees")
        ),
    }
    scored = features.select(
        CAMERA,
        CAMERA_NAME,
        coalesce("earlier_count", lit(0)).alias("earlier_count"),
        coalesce("recent_count", lit(0)).alias("recent_count"),
        *(F.round(score, 3).alias(f"{fault}_score") for fault, score in scores.items()),
    )

    # A moved or stuck camera also shows item drift, so report the first alert as the root cause.
    alerts = (when(col(f"{fault}_score") >= ALERT_THRESHOLD, fault) for fault in scores)
    return scored.withColumns(
        {
            "fault_score": greatest(*(f"{fault}_score" for fault in scores)),
            "likely_fault": coalesce(*alerts),
        }
    )


def _find_active_period(detections: DataFrame) -> tuple[int, int]:
    """Return the time range of days with at least 10% of the row-weighted median daily count."""
    daily_counts = count_by(detections, time_bucket_start(TIME, DAY_MS).alias("day"))
    median = percentile(COUNT, 0.5, col(COUNT)).over(Window.partitionBy())
    active_days = daily_counts.withColumn("usual", median).where(
        10 * col(COUNT) >= col("usual")
    )
    first_day, last_day = active_days.agg(F.min("day"), F.max("day")).fillna(0).first()
    return first_day, last_day + DAY_MS


def _count_by_facet(detections: DataFrame, recent_days: int) -> DataFrame:
    """Count unique detections per camera and period by item, part of day, location and hour."""
    start, end = _find_active_period(detections)
    period = (
        when(
            ~col(TIME).between(start - _CLOCK_TOLERANCE_MS, end + _CLOCK_TOLERANCE_MS),
            _OFF_CLOCK,
        )
        .when(col(TIME) >= end - recent_days * DAY_MS, _RECENT)
        .otherwise(_EARLIER)
    )
    deduped = deduplicate_detections(detections).withColumns(
        {
            "period": period,
            _PART: part_of_day(TIME),
            _HOUR: time_bucket_index(TIME, HOUR_MS),
        }
    )
    facets = [ITEM, _PART, LOCATION, _HOUR]
    return checkpoint(
        deduped.groupingSets(
            [[CAMERA, facet] for facet in facets], CAMERA, *facets
        ).agg(
            coalesce(*(when(grouping(facet) == 0, facet) for facet in facets)).alias(
                "facet"
            ),
            *(count_if(col("period") == name).alias(name) for name in _PERIODS),
        )
    )


def _compute_exposure(facet_counts: DataFrame) -> DataFrame:
    """Compute each camera's earlier location and its rows, hours and effective hours per period."""
    agg_exprs = [most_frequent_agg(LOCATION, count=_EARLIER).alias("earlier_location")]
    for period in _PERIODS:
        hourly_count = when(col("facet") == _HOUR, col(period))
        effective_hours = try_divide(
            F.pow(F.sum(hourly_count), 2), F.sum(F.pow(hourly_count, 2))
        )
        agg_exprs += [
            F.sum(hourly_count).alias(f"{period}_count"),
            count_if(hourly_count > 0).alias(f"{period}_hours"),
            effective_hours.alias(f"{period}_evidence"),
        ]
    return facet_counts.groupBy(CAMERA).agg(*agg_exprs)


def _build_camera_features(facet_counts: DataFrame, cameras: DataFrame) -> DataFrame:
    """Build one row of scoring features per camera."""
    registry = cameras.select(
        col(REGISTERED_CAMERA).alias(CAMERA), CAMERA_NAME, LOCATION
    )
    camera_lookup = Lookup(
        _compute_exposure(facet_counts)
        .join(registry, CAMERA, "full")
        .withColumn("home", coalesce(LOCATION, "earlier_location"))
        .withColumn("timed_hours", col("earlier_hours") + col("recent_hours"))
        .drop(LOCATION),
        [CAMERA],
    )
    recent_share = try_divide(_RECENT, "recent_count")
    shares = array(recent_share, try_divide(_EARLIER, "earlier_count"))
    top_label_shares = F.max(when(col("facet") == ITEM, shares))
    drift_features = (
        camera_lookup.attach(facet_counts.where(col("facet") != _HOUR))
        .groupBy(CAMERA)
        .agg(
            top_label_shares[0].alias("top_share"),
            top_label_shares[1].alias("top_share_before"),
            F.sum(when(col(LOCATION) != col("home"), recent_share)).alias("away_share"),
            *_chi_square_drift(ITEM, "mix"),
            *_chi_square_drift(_PART, "rhythm"),
        )
    )
    return camera_lookup.rows.join(drift_features, CAMERA, "left")


def _chi_square_drift(facet: str, output_col: str) -> tuple[Column, Column]:
    """Return Pearson's reduced chi-square between the two periods and its degrees of freedom."""
    earlier = try_divide(_EARLIER, "earlier_count")
    recent = try_divide(_RECENT, "recent_count")
    variance = earlier / col("recent_evidence") + recent / col("earlier_evidence")
    term = when(col("facet") == facet, try_divide(F.pow(recent - earlier, 2), variance))
    dof = when(count(term) > 1, count(term) - 1)
    return (F.sum(term) / dof).alias(output_col), dof.alias(f"{output_col}_degrees")


def faulty_camera_scores(
    spark: SparkSession, data_dir: str, recent_days: int = 7
) -> DataFrame:
    """Score cameras for signs of being stuck, moved or otherwise faulty."""
    cameras = read_table(spark, data_dir, "video_cameras")
    return score_cameras(read_detections(spark, data_dir), cameras, recent_days)
