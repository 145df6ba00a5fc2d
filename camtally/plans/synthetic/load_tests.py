"""Load-test datasets built from real detections, with a fixed duplicate ratio or a steady rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from camtally.functions.draws import DEFAULT_SEED
from camtally.model import DETECTION, LOCATION, PAIR, TIME
from camtally.operators.dedup import deduplicate_detections
from camtally.operators.joins import Lookup
from camtally.operators.ordering import OrderedRows
from camtally.operators.sampling import sample_duplicate_id_mapping
from camtally.plans.synthetic.shape import (
    DUPLICATE_RATIO,
    FEED_START_MS,
    MAX_GAP_MS,
    MIN_GAP_MS,
)
from camtally.sources.sinks import resolve_output_folder, publish
from camtally.sources.tables import read_detections, read_table
from camtally.sources.workspace import materialize

_REPLAYED = "timestamp_replayed"


def with_test_ids(
    detections: DataFrame, ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deduplicate detections and add a `test_oid` column with the given duplicate `ratio`."""
    id_mapping = sample_duplicate_id_mapping(
        detections, DETECTION, ratio, seed, "test_oid"
    ).hint("shuffle_hash")
    mapped_df = deduplicate_detections(detections, *PAIR).join(
        id_mapping, DETECTION, "left"
    )
    return mapped_df.withColumn("test_oid", coalesce("test_oid", DETECTION))


def build_replay_feed(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Return deduplicated detections at listed locations in time order, with replay timestamps.

    The timestamps are strictly increasing: the original gaps between events are clamped to the
    feed's bounds and cumulatively summed.
    """
    filtered_df = _filter_to_listed_locations(detections, locations)
    return _with_replay_timestamps(filtered_df, detections.count()).select(
        *detections.columns, _REPLAYED
    )


def build_staging_feed(
    detections: DataFrame, locations: DataFrame, ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the replay feed with the schema of `detections` and the given duplicate ID `ratio`.

    The deduplicated rows stay bucketed by ID, so the join shuffles only the ID mapping.
    """
    filtered_df = materialize(
        _filter_to_listed_locations(detections, locations), bucket_by=[DETECTION]
    )
    id_mapping = sample_duplicate_id_mapping(
        filtered_df, DETECTION, ratio, seed, "test_oid"
    ).hint("shuffle_hash")
    replay_df = _with_replay_timestamps(
        filtered_df.join(id_mapping, DETECTION, "left"),
        filtered_df.count(),
        keys_from=filtered_df,
    )
    overrides = {DETECTION: coalesce("test_oid", DETECTION), TIME: col(_REPLAYED)}
    return replay_df.withColumns(overrides).select(*detections.columns)


def _filter_to_listed_locations(
    detections: DataFrame, locations: DataFrame
) -> DataFrame:
    location_lookup = Lookup(locations.select(LOCATION).distinct(), [LOCATION])
    return location_lookup.attach(
        deduplicate_detections(detections), "left_semi", like=detections
    )


def _with_replay_timestamps(
    df: DataFrame, row_count: int, keys_from: DataFrame | None = None
) -> DataFrame:
    timeline = OrderedRows.of(
        df, [TIME, DETECTION], size=row_count, identity=DETECTION, keys_from=keys_from
    )
    original_gap = col(TIME) - col("before")[TIME]
    clamped_gap = least(greatest(original_gap, lit(MIN_GAP_MS)), lit(MAX_GAP_MS))
    elapsed_df = timeline.with_previous("before").summed("elapsed", clamped_gap)
    return elapsed_df.withColumn(_REPLAYED, FEED_START_MS + col("elapsed"))


def repeat_ids_at_ratio(
    spark: SparkSession,
    data_dir: str,
    ratio: float = DUPLICATE_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign test IDs to the detections with an exact duplicate ratio."""
    return with_test_ids(read_detections(spark, data_dir), ratio, seed)


def replay_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the detections as a single replay feed whose file names sort in replay order."""
    locations = read_table(spark, data_dir, "geo_locations")
    feed = build_replay_feed(read_detections(spark, data_dir), locations)
    return publish(feed, resolve_output_folder(spark, output, data_dir))


def synth_detections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ratio: float = DUPLICATE_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish real detections as staging input with a steady rate and a fixed duplicate ratio."""
    locations = read_table(spark, data_dir, "geo_locations")
    feed = build_staging_feed(read_detections(spark, data_dir), locations, ratio, seed)
    return publish(feed, resolve_output_folder(spark, output, data_dir))
