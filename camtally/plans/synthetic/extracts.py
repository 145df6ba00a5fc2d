"""Shareable extracts of the detections: sampled, masked or randomized."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from camtally.functions.draws import DEFAULT_SEED, random_choice
from camtally.model import DETECTION, LOCATION, LOCATION_NAME, ROWS
from camtally.operators.counting import count_by, combine_counts
from camtally.operators.joins import Lookup
from camtally.operators.ordering import OrderedRows
from camtally.operators.ranking import most_frequent_values
from camtally.operators.sampling import SLOT, collect_sample_pool, sample_exactly
from camtally.plans.synthetic.shape import LOCATION_IDS, POOL_SIZES, placeholder_name
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections, read_table
from camtally.sources.workspace import checkpoint_and_count


def extract_sample(
    detections: DataFrame, locations: DataFrame, output_dir: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` locations found in both inputs, write their detections, return the sample."""
    location_counts = count_by(detections, LOCATION, name=ROWS)
    candidates = location_counts.join(locations.select(LOCATION).distinct(), LOCATION)
    sample = Lookup(sample_exactly(candidates, LOCATION, size, seed), [LOCATION])
    publish(sample.attach(detections, "left_semi"), output_dir)
    return sample.rows.select(SLOT, LOCATION, ROWS)


def build_location_masks(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign a masked id and name to each location in either input, preserving id order."""
    all_locations = combine_counts(
        [LOCATION],
        count_by(detections, LOCATION, name=ROWS),
        locations.select(LOCATION),
    )
    all_locations, num_locations = checkpoint_and_count(all_locations)
    numbered = OrderedRows.of(all_locations, [LOCATION], size=num_locations).numbered(
        "position"
    )
    index = col("position") - 1
    return numbered.select(
        LOCATION,
        LOCATION_IDS.evenly(index, num_locations).alias("masked_oid"),
        placeholder_name("location", index).alias("masked_name"),
        ROWS,
    )


def write_masked(
    detections: DataFrame, locations: DataFrame, output_dir: str
) -> DataFrame:
    """Write both tables with masked locations and return the original-to-masked mapping.

    The mapping is not written to `output_dir`, so the directory can be shared as is.
    """
    masks = Lookup(build_location_masks(detections, locations), [LOCATION])
    masked_lookup = masks.rows.select("masked_oid", "masked_name").toDF(
        LOCATION, LOCATION_NAME
    )
    masked_detections = masks.attach(detections).withColumn(LOCATION, col("masked_oid"))
    publish(masked_lookup, f"{output_dir}/masked_locations")
    publish(
        masked_detections.select(*detections.columns), f"{output_dir}/masked_detections"
    )
    return masks.rows


def randomize_detections(detections: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each distinct id a random location, camera and item.

    Values are sampled uniformly from each column's most frequent values.
    """
    random_columns = {}
    for column, size in POOL_SIZES.items():
        pool = collect_sample_pool(
            most_frequent_values(detections, column, size), column, size
        )
        random_columns[column] = random_choice(pool, seed, column, DETECTION)
    return detections.select(DETECTION).distinct().withColumns(random_columns)


def sample_keys(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take a reproducible sample of locations and extract all their detections."""
    locations = read_table(spark, data_dir, "geo_locations")
    output_dir = resolve_output_folder(spark, output, data_dir)
    return extract_sample(
        read_detections(spark, data_dir), locations, output_dir, size, seed
    )


def masked_locations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the detection and location tables with location ids and names masked."""
    locations = read_table(spark, data_dir, "geo_locations")
    output_dir = resolve_output_folder(spark, output, data_dir)
    return write_masked(read_detections(spark, data_dir), locations, output_dir)


def assign_from_pool(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a randomized copy of the detections, with no skew or real observations."""
    return randomize_detections(read_detections(spark, data_dir), seed)
