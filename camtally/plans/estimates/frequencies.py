"""Approximate pair counts using heavy-hitter sketches and sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    get,
    inline,
    lit,
    spark_partition_id,
    split,
)

from camtally.functions.draws import DEFAULT_SEED, random_int_below
from camtally.model import COUNT, DETECTION, ITEM, LOCATION, PAIR, ROWS
from camtally.operators.counting import unique_pair_counts
from camtally.sources.tables import read_detections

_SKETCHES_PER_MERGE = 512


def find_heavy_hitter_pairs(
    detections: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find all pairs with at least `min_share` of the raw rows, and none below half that share.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    Estimates never undercount, and overcount by less than `min_share / 2` of the total rows.
    """
    max_tracked = lit(math.ceil(10 / min_share))
    top_k = lit(math.ceil(2 / min_share))

    # The sketch needs scalar keys. The colon is omitted for a null item but kept for an empty one.
    pair_key = concat_ws(":", coalesce(col(LOCATION).cast("string"), lit("")), ITEM)
    sketches = (
        detections.withColumn(
            "merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge")
        .agg(
            call_function("approx_top_k_accumulate", pair_key, max_tracked).alias(
                "sketch"
            ),
            count("*").alias(ROWS),
        )
        .groupBy(lit("one group, unless there are no rows"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum(ROWS).alias(ROWS),
        )
    )
    estimates = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    key_parts = split("item", ":", 2)
    return (
        sketches.select(ROWS, estimates)
        .where(col("count") >= floor(min_share * col(ROWS)))
        .select(
            get(key_parts, 0).try_cast("bigint").alias(LOCATION),
            get(key_parts, 1).alias(ITEM),
            col("count").alias("row_estimate"),
        )
    )


def estimate_counts_from_sample(
    detections: DataFrame, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count unique detections per pair in a `1 / one_in` sample of IDs and extrapolate totals.

    Sampling by ID avoids bias from duplicates. Unsampled rows are filtered out at the scan.
    """
    sampled = detections.where(
        random_int_below(one_in, seed, "preview", DETECTION) == 0
    )
    return unique_pair_counts(sampled).select(
        *PAIR,
        col(COUNT).alias("sampled_count"),
        (col(COUNT) * one_in).alias("count_estimate")
    )


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter pairs in the raw feed in a single pass with bounded memory."""
    return find_heavy_hitter_pairs(read_detections(spark, data_dir), min_share)


def sampled_pair_counts(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate unique detections per pair from a sample of detection IDs."""
    return estimate_counts_from_sample(read_detections(spark, data_dir), one_in, seed)
