"""Test model outputs against held-out rows, exact solutions and injected faults."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from camtally import jobs
from camtally.functions.epoch import DAY_MS, HOUR_MS
from camtally.operators.dedup import deduplicate_detections
from camtally.plans.learning.clusters import cluster_locations
from camtally.plans.learning.faults import score_cameras
from camtally.plans.learning.forecast import forecast_week
from camtally.plans.learning.suggestions import suggest_items
from camtally.sources.tables import read_detections
from camtally.statements import result_statements
from tests.support import (
    CAMERA_SCHEMA,
    NEW_YEAR_MS,
    exact_page_rank,
    create_df,
    deduplicated_rows,
    collect_sorted,
    sql_rows,
)

FOURTH_WEEK_START = date(2024, 1, 22)
FOURTH_WEEK_START_MS = NEW_YEAR_MS + 21 * DAY_MS


def most_common_items(rows, limit):
    counts = Counter(row[3] for row in rows if row[3] is not None)
    return sorted(counts, key=lambda item: (-counts[item], item))[:limit]


def numbered(rows):
    """Add a unique detection ID to each (location, camera, item, timestamp) tuple."""
    return [(*row[:2], detection_id, *row[2:]) for detection_id, row in enumerate(rows)]


def test_traffic_scores_match_exact_page_rank(spark, data_dir):
    edges = [
        row[:3] for row in sql_rows(data_dir, result_statements()["camera_handoffs"])
    ]
    in_weights, out_weights = Counter(), Counter()
    for source, target, count in edges:
        out_weights[source] += count
        in_weights[target] += count
    result = jobs.camera_traffic_rank(spark, data_dir).collect()
    assert {row[0]: row.score for row in result} == pytest.approx(
        exact_page_rank(edges), rel=0.01
    )
    assert all(row[1:3] == (in_weights[row[0]], out_weights[row[0]]) for row in result)


def test_clusters_are_compact_with_correct_centroid_distances(spark, data_dir):
    deduped = deduplicated_rows(data_dir)
    items = most_common_items(deduped, 40)
    counts = defaultdict(Counter)
    for location, _, _, item, _ in deduped:
        counts[location][item] += 1
    result = collect_sorted(jobs.location_clusters(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (loc, counter.total()) for loc, counter in counts.items()
    )
    if not result:
        return
    features = np.array(
        [[counts[loc][item] / total for item in items] for loc, total, _, _ in result]
    )
    cluster_ids, labels = np.unique([row[2] for row in result], return_inverse=True)
    centroids = np.array(
        [
            features[labels == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), labels]
    assert set(cluster_ids) <= set(range(8))
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.7 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_clusters_do_not_depend_on_partitioning(spark, awkward_dir):
    detections = read_detections(spark, awkward_dir)
    first, second = (
        cluster_locations(detections.repartition(n)).drop("distance") for n in (1, 7)
    )
    assert collect_sorted(first) == collect_sorted(second)


@pytest.mark.parametrize("items", [[None], ["cat", "cat", "dog"]])
def test_fewer_distinct_feature_vectors_than_clusters(spark, items):
    detections = numbered((location, 1, item, 0) for location, item in enumerate(items))
    result = collect_sorted(cluster_locations(create_df(spark, detections)))
    assert len({row[2] for row in result}) == len(set(items))
    assert {row[3] for row in result} == {0.0}


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    counts = Counter(
        (row[0], (row[4] - NEW_YEAR_MS) // DAY_MS + 1)
        for row in deduplicated_rows(data_dir)
    )
    training_locations = sorted(
        {location for location, day in counts if 1 <= day <= 21}
    )
    forecast_keys = [
        (location, day) for location in training_locations for day in range(22, 29)
    ]
    result = collect_sorted(jobs.location_volume_forecast(spark, data_dir))
    expected = [
        (location, date(2024, 1, day), counts[location, day])
        for location, day in forecast_keys
    ]
    assert [row[:3] for row in result] == expected
    assert all(0 <= row[3] < math.inf for row in result)
    error = sum(abs(row[3] - row[2]) for row in result)
    naive_error = sum(
        abs(counts[location, day] - counts[location, day - 7])
        for location, day in forecast_keys
    )
    assert error < naive_error or error == naive_error == 0


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    week = [10, 10, 40, 10, 10, 2, 0]
    volumes = week + [300, *week[1:]] + week + [77] * 7
    detections = [(1, 1, "cat", NEW_YEAR_MS + day * DAY_MS) for day in range(28)]
    detections = numbered(
        row for row, volume in zip(detections, volumes) for _ in range(volume)
    )
    result = collect_sorted(
        forecast_week(create_df(spark, detections), FOURTH_WEEK_START)
    )
    assert [row[2:] for row in result] == [(77, volume) for volume in week]


def test_suggestions_beat_most_frequent_baseline_on_held_out_rows(spark, data_dir):
    deduped = deduplicated_rows(data_dir)
    training = [
        row for row in deduped if row[3] is not None and row[4] < FOURTH_WEEK_START_MS
    ]
    result = collect_sorted(jobs.missing_item_prediction(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        row[2:4] for row in set(deduped) - set(training)
    )
    assert {row[2] for row in result} <= {row[3] for row in training}
    most_frequent = most_common_items(training, 1)
    hits = sum(item == predicted for _, item, predicted in result)
    assert hits >= 1.5 * sum(item in most_frequent for _, item, _ in result)


def test_held_out_labels_do_not_leak_into_suggestions(spark, awkward_dir):
    detections = deduplicate_detections(read_detections(spark, awkward_dir))
    is_held_out = col("timestamp_detected") >= FOURTH_WEEK_START_MS
    relabelled = when(is_held_out, "x").otherwise(col("item_name"))
    altered = detections.withColumn("item_name", relabelled)
    first, second = (
        suggest_items(df, FOURTH_WEEK_START) for df in (detections, altered)
    )
    assert collect_sorted(first.drop("item_name")) == collect_sorted(
        second.drop("item_name")
    )


def test_suggestions_fall_back_from_time_and_camera_to_location_to_global(spark):
    night = FOURTH_WEEK_START_MS - DAY_MS
    noon = FOURTH_WEEK_START_MS - 12 * HOUR_MS
    unlabelled = [
        (1, 1, None, night),
        (1, 1, None, noon),
        (2, 3, None, noon),
        (2, 9, None, noon),
    ]
    unlabelled.append((9, 9, None, noon))
    training = [(1, 1, "fox", night)] * 80 + [(1, 1, "bus", noon)] * 90
    training += [(2, 2, "van", noon)] * 50 + [(2, 3, "kite", noon)] * 20
    result = collect_sorted(
        suggest_items(
            create_df(spark, numbered(unlabelled + training)), FOURTH_WEEK_START
        )
    )
    assert [row[2] for row in result] == ["fox", "bus", "kite", "van", "bus"]
    untrained = suggest_items(create_df(spark, numbered(unlabelled)), FOURTH_WEEK_START)
    assert [row[2] for row in collect_sorted(untrained)] == [None] * 5


def test_every_camera_gets_finite_fault_scores(spark, data_dir):
    query = "SELECT video_camera_oid FROM detections UNION SELECT camera_oid FROM video_cameras"
    result = jobs.faulty_camera_scores(spark, data_dir).collect()
    assert sorted(row[:1] for row in result) == sorted(sql_rows(data_dir, query))
    assert all(0 <= row.fault_score < math.inf for row in result)


def test_injected_faults_are_detected_and_classified(spark):
    rng = random.Random(2)
    faults = dict(enumerate(["moved", "stuck", "clock", "quiet", "mix", "rhythm"]))
    detections = []
    for camera in range(60):
        for day in range(28):
            fault = faults.get(camera) if day >= 21 else None
            location = 99 if fault == "moved" else camera % 5
            hours = range(6) if fault == "rhythm" else range(6, 24)
            items = (
                "uvwxyz" if fault == "mix" else "a" if fault == "stuck" else "abcdef"
            )
            for hour in rng.sample(hours, 0 if fault == "quiet" else 4):
                ts = (
                    (0 if fault == "clock" else NEW_YEAR_MS)
                    + day * DAY_MS
                    + hour * HOUR_MS
                )
                detections += [(location, camera, rng.choice(items), ts)] * rng.randint(
                    1, 3
                )
    cameras = create_df(
        spark, [(camera, "name", camera % 5) for camera in range(61)], CAMERA_SCHEMA
    )
    faults[60] = "silent"
    scores = score_cameras(create_df(spark, numbered(detections)), cameras).collect()
    assert {row[0]: row.likely_fault for row in scores if row.likely_fault} == faults


def test_clustering_raises_when_not_converged(spark, sample_dir):
    with pytest.raises(RuntimeError, match="not settled"):
        jobs.location_clusters(spark, sample_dir, max_iterations=1)
