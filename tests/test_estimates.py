"""Estimates stay within their stated error bounds of the exact values."""

import math
from collections import defaultdict

from pyspark.sql.functions import col, when

from camtally import jobs
from camtally.plans.estimates import frequencies
from camtally.plans.estimates.deliveries import probe_id_bloom_filter
from camtally.plans.estimates.distinct import estimate_weekly_reach
from camtally.sources.tables import read_detections, read_table
from camtally.statements import result_statements
from tests.support import by_key, collect_sorted, sql_rows


def assert_close_counts(estimate_exact_pairs, usual_slack):
    errors = [
        (abs(estimate - exact), exact) for estimate, exact in estimate_exact_pairs
    ]
    assert all(error <= max(5, 0.10 * exact) for error, exact in errors)
    num_close = sum(error <= max(usual_slack, 0.05 * exact) for error, exact in errors)
    assert num_close >= 0.95 * len(errors)


def assert_heavy_pairs(estimates, exact):
    total = sum(exact.values())
    assert all(
        pair in estimates for pair, count in exact.items() if count >= 0.001 * total
    )
    for pair, estimate in estimates.items():
        assert exact[pair] >= 0.0005 * total
        assert abs(estimate - exact[pair]) <= 0.0005 * total


def test_approx_distinct_ids_per_location(spark, data_dir):
    query = """SELECT geographical_location_oid, count(*), count(DISTINCT detection_oid)
        FROM detections GROUP BY ALL"""
    exact = by_key(sql_rows(data_dir, query))
    estimates = by_key(jobs.approx_unique_by_location(spark, data_dir).collect())
    assert estimates.keys() == exact.keys()
    assert all(
        1 <= estimate <= row_count for (_, row_count), estimate in estimates.items()
    )
    assert_close_counts([(estimates[key], exact[key]) for key in exact], usual_slack=2)


def test_weekly_reach_from_stored_sketches(spark, data_dir, tmp_path):
    query = """SELECT date_trunc('week', epoch_ms(timestamp_detected))::DATE, item_name,
            count(DISTINCT epoch_ms(timestamp_detected)::DATE), count(DISTINCT video_camera_oid)
        FROM detections WHERE item_name IS NOT NULL GROUP BY ALL"""
    exact = by_key(sql_rows(data_dir, query))
    estimates = by_key(
        jobs.approx_weekly_item_reach(spark, data_dir, tmp_path).collect()
    )
    assert estimates.keys() == exact.keys()
    assert all(estimate >= 1 for estimate in estimates.values())
    assert_close_counts([(estimates[key], exact[key]) for key in exact], usual_slack=1)
    assert (
        by_key(
            estimate_weekly_reach(spark.read.parquet(str(tmp_path))).collect()
        ).keys()
        == exact.keys()
    )


def test_heavy_hitter_pairs(spark, data_dir):
    exact = by_key(sql_rows(data_dir, result_statements()["count_pairs"]))
    assert_heavy_pairs(
        by_key(jobs.approx_heavy_pairs(spark, data_dir).collect()), exact
    )


def test_heavy_hitter_pairs_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(frequencies, "_SKETCHES_PER_MERGE", 2)
    row_id = col("id")
    location = (
        when(row_id % 1000 < 2, None)
        .when(row_id % 3 == 0, -1)
        .otherwise(row_id % 100_000)
    )
    item = when(row_id % 1000 == 0, None).when(row_id % 1000 == 1, "").otherwise("a:b")
    df = spark.range(0, 300_000, 1, 6).select(
        location.alias("geographical_location_oid"), item.alias("item_name")
    )
    estimates = by_key(frequencies.find_heavy_hitter_pairs(df).collect())
    assert estimates.keys() == {(None, None), (None, ""), (-1, "a:b")}
    assert_heavy_pairs(estimates, by_key(df.groupBy(*df.columns).count().collect()))


def test_delay_quantiles(spark, data_dir):
    delays = defaultdict(list)
    query = """SELECT geographical_location_oid, timestamp_received - timestamp_detected AS delay
        FROM detection_inbox WHERE delay IS NOT NULL ORDER BY delay"""
    for location, delay in sql_rows(data_dir, query):
        delays[location].append(delay)
    estimates = jobs.approx_delay_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(delays)
    for location, count, *quantiles in estimates:
        assert count == len(delays[location])
        assert quantiles == sorted(quantiles)
        for prob, estimate in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            min_rank = math.floor((prob - 0.005) * count)
            max_rank = math.ceil((prob + 0.005) * count)
            assert estimate in delays[location][max(min_rank, 1) - 1 : max_rank]


def test_sampled_counts(spark, data_dir):
    exact = by_key(sql_rows(data_dir, result_statements()["sort_by_count"]))
    result = jobs.sampled_pair_counts(spark, data_dir).collect()
    assert all(row.count_estimate == 10 * row.sampled_count for row in result)
    sampled = by_key(row[:3] for row in result)
    assert all(1 <= count <= exact[pair] for pair, count in sampled.items())
    comparisons = [(sampled.get(pair, 0), count) for pair, count in exact.items()]
    for sampled_count, count in [
        *comparisons,
        (sum(sampled.values()), sum(exact.values())),
    ]:
        assert abs(10 * sampled_count - count) <= 18 * math.sqrt(count) + 60


def test_sampling_ignores_row_order_and_duplicates(spark, awkward_dir):
    detections = read_detections(spark, awkward_dir)
    sampled = collect_sorted(frequencies.estimate_counts_from_sample(detections))
    duplicated = detections.union(detections).repartition(7)
    assert (
        collect_sorted(frequencies.estimate_counts_from_sample(duplicated)) == sampled
    )
    assert (
        collect_sorted(frequencies.estimate_counts_from_sample(detections, seed=1))
        != sampled
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    query = """SELECT detection_oid, count(*),
            detection_oid IN (SELECT detection_oid FROM detections)
        FROM detection_inbox WHERE detection_oid IS NOT NULL GROUP BY detection_oid"""
    is_known = by_key(sql_rows(data_dir, query))
    flagged = by_key(jobs.seen_id_screen(spark, data_dir, tmp_path).collect())
    assert flagged.keys() == is_known.keys()
    assert all(flagged[key] for key in is_known if is_known[key])
    unknown_id_flags = [flagged[key] for key in is_known if not is_known[key]]
    assert sum(unknown_id_flags) <= 0.02 * len(unknown_id_flags) + 5

    inbox = read_table(spark, data_dir, "detection_inbox")
    assert (
        by_key(
            probe_id_bloom_filter(inbox, spark.read.parquet(str(tmp_path))).collect()
        )
        == flagged
    )
