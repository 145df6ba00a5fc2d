"""Top-N ranking variants: per item, with ties, by normalized label and by lift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from camtally.functions.arithmetic import fraction_sort_key
from camtally.functions.labels import normalized_label
from camtally.model import COUNT, ITEM, LOCATION, LOCATION_NAME, PAIR, RANK
from camtally.operators.counting import count_by, unique_pair_counts
from camtally.operators.joins import Lookup, join_on
from camtally.operators.names import with_location_names
from camtally.operators.ranking import count_desc_order, top_n_per_group
from camtally.sources.tables import read_detections, read_table
from camtally.sources.workspace import checkpoint


def rank_locations_per_item(
    detections: DataFrame, locations: DataFrame, top_x: int = 5
) -> DataFrame:
    """Return each item's `top_x` locations with their share of that item's detections."""
    counts = checkpoint(unique_pair_counts(detections))
    ranked = top_n_per_group(
        counts, count_desc_order(LOCATION), top_x, [ITEM], "location_rank"
    )
    with_totals = join_on(
        ranked, _sum_counts_by_key(counts, ITEM, "item_total"), [ITEM]
    )
    share = (col(COUNT) / col("item_total")).alias("item_share")
    with_names = with_location_names(with_totals, locations)
    return with_names.select(
        ITEM, "location_rank", LOCATION, LOCATION_NAME, COUNT, share
    )


def rank_items_with_ties(detections: DataFrame, top_x: int = 5) -> DataFrame:
    """Return each location's items up to rank `top_x`, giving equal counts the same rank.

    Ties can be arbitrarily large, so the window ranks a location's distinct counts, not its items.
    """
    counts = checkpoint(unique_pair_counts(detections))
    cumulative_window = Window.partitionBy(LOCATION).orderBy(desc(COUNT))
    rank = F.sum("tie_size").over(cumulative_window) - col("tie_size") + 1
    tie_groups = count_by(counts, LOCATION, COUNT, name="tie_size").withColumn(
        RANK, rank
    )
    rank_lookup = Lookup(tie_groups.where(col(RANK) <= top_x), [LOCATION, COUNT])
    ranked = rank_lookup.attach(counts, "inner")
    return ranked.select(*PAIR, COUNT, col(RANK).cast("int"), "tie_size")


def rank_normalized_labels(detections: DataFrame, top_x: int = 5) -> DataFrame:
    """Return each location's `top_x` labels after normalizing spelling variants.

    Raw labels are counted first, so normalization runs once per pair instead of once per row.
    """
    label_counts = (
        unique_pair_counts(detections)
        .withColumn("item_label", normalized_label(ITEM))
        .where(col("item_label") != "")
        .groupBy(LOCATION, "item_label")
        .agg(F.sum(COUNT).alias(COUNT), count("*").alias("spelling_count"))
    )
    ranked = top_n_per_group(
        label_counts, count_desc_order("item_label"), top_x, [LOCATION]
    )
    return ranked.select(LOCATION, RANK, "item_label", COUNT, "spelling_count")


def rank_items_by_lift(
    detections: DataFrame, top_x: int = 3, min_count: int = 5
) -> DataFrame:
    """Return each location's `top_x` items by lift (local share divided by global share).

    Pairs below `min_count` are too rare to rank but count towards totals. Null items are excluded.
    """
    counts = checkpoint(unique_pair_counts(detections).where(col(ITEM).isNotNull()))
    item_totals = Lookup(_sum_counts_by_key(counts, ITEM, "item_total"), [ITEM])
    candidates = item_totals.attach(counts.where(col(COUNT) >= min_count))

    # Within a location, lift increases as the fraction of the item's detections elsewhere falls.
    lift_sort_key = fraction_sort_key(col("item_total") - col(COUNT), col("item_total"))
    ranked = top_n_per_group(candidates, [lift_sort_key, ITEM], top_x, [LOCATION])

    grand_total = item_totals.rows.agg(F.sum("item_total")).scalar()
    lift = (col(COUNT) / col("location_total")) / (col("item_total") / grand_total)
    return join_on(
        ranked, _sum_counts_by_key(counts, LOCATION, "location_total"), [LOCATION]
    ).select(LOCATION, RANK, ITEM, COUNT, lift.alias("lift"))


def _sum_counts_by_key(counts: DataFrame, key: str, output_col: str) -> DataFrame:
    return counts.groupBy(key).agg(F.sum(COUNT).alias(output_col))


def top_locations_per_item(
    spark: SparkSession, data_dir: str, top_x: int = 5
) -> DataFrame:
    """List the locations where each item is detected most often."""
    locations = read_table(spark, data_dir, "geo_locations")
    return rank_locations_per_item(read_detections(spark, data_dir), locations, top_x)


def top_items_with_ties(
    spark: SparkSession, data_dir: str, top_x: int = 5
) -> DataFrame:
    """List each location's top items, including ties at the cutoff."""
    return rank_items_with_ties(read_detections(spark, data_dir), top_x)


def top_items_normalized(
    spark: SparkSession, data_dir: str, top_x: int = 5
) -> DataFrame:
    """List each location's top items after normalizing case, whitespace and Unicode form."""
    return rank_normalized_labels(read_detections(spark, data_dir), top_x)


def distinctive_items(spark: SparkSession, data_dir: str, top_x: int = 3) -> DataFrame:
    """List each location's most distinctive items, ranked by lift."""
    return rank_items_by_lift(read_detections(spark, data_dir), top_x)
