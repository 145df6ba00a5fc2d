"""Global ranking of location-item pairs, and the share of detections the top pairs cover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from camtally.functions.arithmetic import integer_divide
from camtally.model import COUNT, PAIR, RANK
from camtally.operators.counting import count_by, unique_pair_counts
from camtally.operators.ordering import OrderedRows
from camtally.operators.ranking import count_desc_order, top_n_per_group
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections


def rank_all_pairs(detections: DataFrame) -> DataFrame:
    """Rank all pairs by unique detection count and return them in rank order."""
    pairs = OrderedRows.of(unique_pair_counts(detections), count_desc_order(*PAIR))
    return pairs.numbered(RANK).withColumn(RANK, col(RANK).cast("int"))


def coverage_by_percent(pair_counts: DataFrame) -> DataFrame:
    """Return the minimum number of top pairs needed to cover each whole percentage of detections.

    Tied pairs are interchangeable, so the pairs are never sorted. The window runs over their
    distinct counts, of which there are at most sqrt(2N) for N detections.
    """
    count = col(COUNT)
    num_pairs = col("pairs")
    total = col("total")
    running_window = Window.orderBy(count.desc())
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = count_by(pair_counts, COUNT, name="pairs").withColumns(
        {
            "pairs_before": F.sum(num_pairs).over(running_window) - num_pairs,
            "covered_before": F.sum(count * num_pairs).over(running_window)
            - count * num_pairs,
            "total": F.sum(count * num_pairs).over(full_window),
        }
    )
    covered_before = col("covered_before")
    min_pct = integer_divide(100 * covered_before, total) + 1
    max_pct = integer_divide(100 * (covered_before + count * num_pairs), total)
    coverage = histogram.where(min_pct <= max_pct).withColumn(
        "percent", explode(sequence(min_pct, max_pct))
    )

    shortfall = col("percent") * total - 100 * covered_before
    pairs_needed = integer_divide(shortfall - 1, 100 * count) + 1
    return coverage.select(
        col("percent").cast("int").alias("percent_covered"),
        (col("pairs_before") + pairs_needed).alias("top_x"),
        (covered_before + pairs_needed * count).alias("covered_count"),
        count.alias("last_pair_count"),
    )


def rank_global(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ranking of all pairs. Reading the files in name order gives rows in rank order."""
    ranking = rank_all_pairs(read_detections(spark, data_dir))
    return publish(ranking, resolve_output_folder(spark, output, data_dir))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all pairs by descending unique detection count, without adding a rank column."""
    return unique_pair_counts(read_detections(spark, data_dir)).orderBy(
        *count_desc_order(*PAIR)
    )


def top_x_global(spark: SparkSession, data_dir: str, top_x: int = 25) -> DataFrame:
    """Return the `top_x` pairs of the main report, with their location ids and counts."""
    counts = unique_pair_counts(read_detections(spark, data_dir))
    return top_n_per_group(counts, count_desc_order(*PAIR), top_x)


def top_x_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of report rows needed to cover each percentage of unique detections."""
    return coverage_by_percent(unique_pair_counts(read_detections(spark, data_dir)))
