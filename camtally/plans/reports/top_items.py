"""The main report: the most frequently detected items and their locations.

Detections are shuffled once, by id. Counting, top X selection and the name lookup all operate on
aggregated data.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from camtally.model import (
    CAMERA,
    CAMERA_NAME,
    COUNT,
    ITEM,
    LOCATION,
    PAIR,
    RANK,
    REGISTERED_CAMERA,
)
from camtally.operators.counting import unique_pair_counts
from camtally.operators.names import with_location_names, with_location_names_bounded
from camtally.operators.ranking import count_desc_order, top_n_per_group
from camtally.operators.roles import STANDARD_ROLES, ColumnRoles
from camtally.sources.sinks import (
    resolve_output_outside_tables,
    resolve_output_folder,
    publish,
)
from camtally.sources.tables import table_path
from camtally.sources.workspace import shared_folder

CAMERA_ROLES = ColumnRoles(
    location=CAMERA,
    lookup_key=REGISTERED_CAMERA,
    lookup_name=CAMERA_NAME,
    report_name=CAMERA_NAME,
)

SUPPLIER_ROLES = ColumnRoles(
    detection="l_orderkey",
    item="l_returnflag",
    location="l_suppkey",
    time="l_shipdate",
    lookup_key="s_suppkey",
    lookup_name="s_name",
    report_name="supplier_name",
    report_rank="flag_rank",
    report_item="flag",
)


def overall_report(
    detections: DataFrame,
    locations: DataFrame,
    top_x: int,
    roles: ColumnRoles = STANDARD_ROLES,
) -> DataFrame:
    """Return the location name, rank and item of the `top_x` pairs by unique detection count.

    Rows are sorted by rank. Ties are broken by location id, then item, both ascending.
    """
    counts = unique_pair_counts(roles.bind_facts(detections))
    top_pairs = top_n_per_group(counts, count_desc_order(*PAIR), top_x)
    enriched = with_location_names_bounded(
        top_pairs, roles.bind_lookup(locations), top_x
    )
    return enriched.orderBy(RANK).select(*roles.report_columns())


def per_location_report(
    detections: DataFrame,
    locations: DataFrame,
    top_x: int,
    roles: ColumnRoles = STANDARD_ROLES,
) -> DataFrame:
    """Return the `top_x` items per location, with the location id since names are not unique."""
    counts = unique_pair_counts(roles.bind_facts(detections))
    top_items = top_n_per_group(
        counts, count_desc_order(ITEM), top_x, within=[LOCATION]
    )
    enriched = with_location_names(
        top_items, roles.bind_lookup(locations), per_location=top_x
    )
    return enriched.select(
        enriched[LOCATION].alias(roles.location), *roles.report_columns(), COUNT
    )


def run_report(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output: str | None,
    top_x: int,
    roles: ColumnRoles = STANDARD_ROLES,
    per_location: bool = False,
) -> DataFrame:
    """Read two Parquet inputs, overwrite `output` with the report and return the written data.

    On a cluster, the shared folder must be configured even though only large reports use it.
    """
    shared_folder(spark)
    output = resolve_output_outside_tables(
        spark, output, detections_path, locations_path
    )
    build_report = per_location_report if per_location else overall_report
    detections = spark.read.parquet(detections_path)
    locations = spark.read.parquet(locations_path)
    return publish(build_report(detections, locations, top_x, roles), output)


def top_items_report(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 25
) -> DataFrame:
    """Report the (location, item) pairs with the most unique detections."""
    input_paths = table_path(data_dir, "detections"), table_path(
        data_dir, "geo_locations"
    )
    return run_report(spark, *input_paths, output, top_x)


def project_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report all pairs, with no row limit, using the main report's three-column schema."""
    return top_items_report(spark, data_dir, output, top_x=sys.maxsize)


def top_items_report_rerun(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 5
) -> DataFrame:
    """Publish the default report, then overwrite it with one limited to `top_x` rows."""
    output = resolve_output_folder(spark, output, data_dir)
    top_items_report(spark, data_dir, output)
    return top_items_report(spark, data_dir, output, top_x)


def top_items_per_location_report(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 5
) -> DataFrame:
    """Report each location's most detected items."""
    input_paths = table_path(data_dir, "detections"), table_path(
        data_dir, "geo_locations"
    )
    return run_report(spark, *input_paths, output, top_x, per_location=True)


def top_items_report_skewed(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 1200
) -> DataFrame:
    """Report the top pairs of the narrow surge feed, which is skewed towards one location.

    Rows are partitioned by id and partially aggregated, so no task gets all the hot key's rows.
    """
    input_paths = table_path(data_dir, "surge_detections"), table_path(
        data_dir, "geo_locations"
    )
    return run_report(spark, *input_paths, output, top_x)


def top_items_by_camera_report(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 1000
) -> DataFrame:
    """Report the (camera, item) pairs with the most unique detections."""
    input_paths = table_path(data_dir, "detections"), table_path(
        data_dir, "video_cameras"
    )
    return run_report(spark, *input_paths, output, top_x, CAMERA_ROLES)


def top_flags_by_supplier_report(
    spark: SparkSession, data_dir: str, output: str | None = None, top_x: int = 25
) -> DataFrame:
    """Report the top (supplier, return flag) pairs, counting each order's first shipped line."""
    input_paths = table_path(data_dir, "lineitem"), table_path(data_dir, "supplier")
    return run_report(spark, *input_paths, output, top_x, SUPPLIER_ROLES)
