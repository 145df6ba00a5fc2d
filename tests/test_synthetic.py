"""Tests for sampling, masking, randomization and test feeds: size, uniformity and determinism."""

import itertools
import math
from collections import Counter

import pytest

from camtally import jobs, run_report
from camtally.plans.synthetic.extracts import extract_sample, randomize_detections
from camtally.plans.synthetic.load_tests import with_test_ids
from camtally.statements import result_statements
from tests.support import (
    LOCATION_SCHEMA,
    NEW_YEAR_MS,
    assert_matches_statement,
    create_df,
    sort_rows,
    deduplicated_rows,
    rows_in_file_order,
    collect_sorted,
    sql_rows,
)

ROWS_PER_LOCATION = (
    "SELECT geographical_location_oid, count(*) FROM detections GROUP BY ALL"
)


def listed_locations(data_dir):
    return {location_id for location_id, _ in sql_rows(data_dir, "FROM geo_locations")}


def assert_uniform(samples, pool):
    counts = Counter(samples)
    expected = len(samples) / max(len(pool), 1)
    assert counts.keys() <= set(pool)
    assert all(
        abs(counts[value] - expected) <= 6 * math.sqrt(expected) + 6 for value in pool
    )


def assert_replay_gaps_in_range(timestamps):
    assert all(
        1000 <= b - a <= 4999 for a, b in itertools.pairwise([NEW_YEAR_MS, *timestamps])
    )


def test_sample_contains_exactly_the_rows_of_sampled_locations(
    spark, data_dir, tmp_path
):
    sample = collect_sorted(jobs.sample_keys(spark, data_dir, tmp_path))
    counts = dict(sql_rows(data_dir, ROWS_PER_LOCATION))
    candidates = counts.keys() & listed_locations(data_dir)
    sampled_counts = {location_id: count for _, location_id, count in sample}
    assert [slot for slot, _, _ in sample] == list(range(min(100, len(candidates))))
    assert len(sampled_counts) == len(sample) and sampled_counts.keys() <= candidates
    assert sampled_counts.items() <= counts.items()
    expected = [
        row for row in sql_rows(data_dir, "FROM detections") if row[0] in sampled_counts
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path))) == sort_rows(expected)


def test_sample_is_uniform_and_depends_only_on_seed(spark, tmp_path):
    detection_rows = [
        (i, 1, 1, "cat", 0) for i in range(400) for _ in range(1 + i // 20)
    ]
    location_rows = [(i, "name") for i in range(400)]

    def sample_location_ids(detection_rows, location_rows, seed):
        detections_df = create_df(spark, detection_rows)
        locations_df = create_df(spark, location_rows, LOCATION_SCHEMA)
        sample_df = extract_sample(
            detections_df, locations_df, str(tmp_path), 100, seed
        )
        return [location_id for _, location_id, _ in collect_sorted(sample_df)]

    sampled_ids = sample_location_ids(detection_rows, location_rows, 42)
    assert 35 <= sum(location_id < 200 for location_id in sampled_ids) <= 65
    assert (
        sample_location_ids(
            detection_rows[::-1], location_rows + location_rows[:50] * 9, 42
        )
        == sampled_ids
    )
    assert sample_location_ids(detection_rows, location_rows, 43) != sampled_ids


def test_location_masking_is_reversible(spark, data_dir, tmp_path):
    mapping = collect_sorted(jobs.masked_locations(spark, data_dir, tmp_path))
    counts = dict(sql_rows(data_dir, ROWS_PER_LOCATION))
    original_ids = sorted(counts.keys() | listed_locations(data_dir))
    assert mapping == [
        (
            location_id,
            10**9 + i * (8_999_999_999 // len(original_ids)),
            f"location_{i}",
            counts.get(location_id, 0),
        )
        for i, location_id in enumerate(original_ids)
    ]
    masked_locations_df = spark.read.parquet(str(tmp_path / "masked_locations"))
    assert collect_sorted(masked_locations_df) == [row[1:3] for row in mapping]
    masked_to_original = {
        masked_id: location_id for location_id, masked_id, _, _ in mapping
    }
    masked_rows = spark.read.parquet(str(tmp_path / "masked_detections")).collect()
    restored_rows = sort_rows(
        (masked_to_original[row[0]], *row[1:]) for row in masked_rows
    )
    assert restored_rows == sort_rows(sql_rows(data_dir, "FROM detections"))


def test_randomized_values_are_uniform_and_independent(spark, data_dir):
    result_df = jobs.assign_from_pool(spark, data_dir)
    rows = collect_sorted(result_df)
    assert [row[0] for row in rows] == sorted(
        row[2] for row in deduplicated_rows(data_dir)
    )
    pools = {}
    for col_index, pool_size in {1: 100, 2: 500, 3: 40}.items():
        top_values_sql = f"""SELECT {result_df.columns[col_index]} AS value FROM detections WHERE value IS NOT NULL
            GROUP BY ALL ORDER BY count(*) DESC, value LIMIT {pool_size}"""
        pools[col_index] = [value for (value,) in sql_rows(data_dir, top_values_sql)]
        assert_uniform([row[col_index] for row in rows], pools[col_index])
    assert_uniform(
        [(row[1], row[3]) for row in rows], list(itertools.product(pools[1], pools[3]))
    )


def test_randomization_ignores_partitioning_and_returns_null_for_empty_pool(spark):
    detections_df = create_df(spark, [(i % 5, i % 7, i, None, 0) for i in range(99)])
    randomized_rows = collect_sorted(randomize_detections(detections_df))
    assert {row[3] for row in randomized_rows} == {None}
    assert (
        collect_sorted(
            randomize_detections(detections_df.union(detections_df).repartition(7))
        )
        == randomized_rows
    )


def test_generated_ids_match_exact_duplicate_ratio(spark, data_dir):
    rows = collect_sorted(jobs.repeat_ids_at_ratio(spark, data_dir))
    source_rows = deduplicated_rows(data_dir)
    assert [row[:3] for row in rows] == sort_rows(
        (row[2], row[0], row[3]) for row in source_rows
    )
    unchanged_ids = {row[0] for row in rows if row[0] == row[3]}
    id_counts = Counter(row[3] for row in rows)
    assert (
        len(unchanged_ids) == 4 * len(rows) // 5 and id_counts.keys() == unchanged_ids
    )
    assert max(id_counts.values(), default=0) <= 20
    for col_index in (2, 4):
        lower_half = sorted(source_rows, key=lambda row: row[col_index])[
            : len(source_rows) // 2
        ]
        num_changed = sum(row[2] not in unchanged_ids for row in lower_half)
        assert abs(num_changed - (len(rows) - len(unchanged_ids)) / 2) <= 2 * math.sqrt(
            len(rows)
        )


@pytest.mark.parametrize("ratio, distinct", [(0, 100), (0.9, 10), (1, 1)])
def test_generated_ids_respect_custom_ratio_and_ignore_partitioning(
    spark, ratio, distinct
):
    detections_df = create_df(spark, [(1, 1, i, "cat", 0) for i in range(100)])
    rows = collect_sorted(with_test_ids(detections_df, ratio))
    assert (len(rows), len({row[3] for row in rows})) == (100, distinct)
    assert (
        collect_sorted(
            with_test_ids(detections_df.union(detections_df).repartition(7), ratio)
        )
        == rows
    )


@pytest.mark.parametrize("ratio", [-0.1, 1.1, math.nan])
def test_rejects_out_of_range_ratio(spark, ratio):
    with pytest.raises(ValueError, match="ratio"):
        with_test_ids(create_df(spark, []), ratio)


def test_replay_files_are_sorted_by_replay_timestamp(spark, sample_dir, tmp_path):
    feed_df = jobs.replay_timeline(spark, sample_dir, tmp_path)
    assert_matches_statement(
        feed_df, sample_dir, result_statements()["replay_timeline"]
    )
    assert len(list(tmp_path.glob("*.parquet"))) > 1
    assert_replay_gaps_in_range(
        row["timestamp_replayed"] for row in rows_in_file_order(tmp_path)
    )


def test_staging_feed_matches_source_detections_and_is_valid_report_input(
    spark, data_dir, tmp_path
):
    rows = jobs.synth_detections(spark, data_dir, tmp_path).collect()
    location_ids = listed_locations(data_dir)
    source_rows = [row for row in deduplicated_rows(data_dir) if row[0] in location_ids]
    assert Counter((r[0], r[1], r[3]) for r in rows) == Counter(
        (r[0], r[1], r[3]) for r in source_rows
    )
    assert len({row.detection_oid for row in rows}) == 4 * len(rows) // 5
    assert_replay_gaps_in_range(
        row["timestamp_detected"] for row in rows_in_file_order(tmp_path)
    )
    report_df = run_report(
        spark, str(tmp_path), f"{data_dir}/geo_locations.parquet", None, 5
    )
    assert report_df.count() == min(5, len(rows))
