"""Connected components of an undirected graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from camtally.model import NODE, SOURCE, TARGET
from camtally.operators.joins import Lookup
from camtally.sources.workspace import checkpoint_measured, materialize

COMPONENT = "component"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node id in its component, omitting the minimum node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, and each iteration at least halves path
    lengths. It converges when no edge changes, leaving each component a star around its minimum.
    """
    star_edges, edge_count, _ = _materialize_edges(
        edges.where(col(SOURCE) != col(TARGET)).select(
            greatest(SOURCE, TARGET).alias(NODE),
            least(SOURCE, TARGET).alias(COMPONENT),
            lit(True).alias("moved"),
        )
    )
    changed_count = edge_count
    while changed_count:
        next_edges = _small_star(_large_star(star_edges, edge_count), edge_count)
        star_edges, edge_count, changed_count = _materialize_edges(next_edges)
    return star_edges


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Deduplicate and materialize the edges. Return them with their total and changed counts."""
    distinct_edges = edges.groupBy(NODE, COMPONENT).agg(bool_or("moved").alias("moved"))
    counts = array(count("*"), count_if("moved"))

    # A checkpoint would keep the plan's size estimate, which every self-join squares.
    materialized, (edge_count, changed_count) = checkpoint_measured(
        distinct_edges, counts, materialize
    )
    return materialized.drop("moved"), edge_count, changed_count


def _min_neighbours(edges: DataFrame, edge_count: int) -> Lookup:
    min_neighbours = edges.groupBy(NODE).agg(F.min(COMPONENT).alias("least"))
    return Lookup(min_neighbours, [NODE], at_most=edge_count)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = _min_neighbours(edges, edge_count).attach(edges, on=[COMPONENT])
    return joined.select(
        NODE,
        coalesce("least", COMPONENT).alias(COMPONENT),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    joined = _min_neighbours(edges, edge_count).attach(edges)
    is_redirected = col(COMPONENT) != col("least")
    return joined.select(
        when(is_redirected, col(COMPONENT)).otherwise(col(NODE)).alias(NODE),
        col("least").alias(COMPONENT),
        (col("moved") | is_redirected).alias("moved"),
    )
