"""Exact k-nearest-neighbour search over sparse positive vectors, by cosine similarity.

Vectors with the same dominant feature are grouped into blocks of bounded size. Each vector is
first compared within its own block, which gives it a similarity threshold. Block pairs whose
bounding cones are too far apart to meet any threshold are pruned. A vector is then compared only
with the remaining blocks whose upper bound meets its threshold. Each task computes similarities
by matrix multiplication and emits only the top k matches per vector.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from camtally.operators.counting import count_by
from camtally.operators.joins import Lookup
from camtally.operators.ordering import OrderedRows
from camtally.operators.ranking import top_n_per_group
from camtally.operators.vector_blocks import (
    ANGLE_TOLERANCE,
    CONE_SCHEMA,
    DECIMALS,
    MATCH_SCHEMA,
    NEIGHBOUR,
    OWNER,
    SIMILARITY,
    VISIT_SCHEMA,
    top_k_matches,
    cone,
    worthwhile_visits,
)
from camtally.sources.workspace import checkpoint, checkpoint_and_count

FEATURE = "feature"
WEIGHT = "weight"
PLACE = "place"

_MAX_BLOCK_SIZE = 2048
_VISITORS_PER_TASK = 4096
_CONES_PER_TASK = 256


def nearest_by_cosine(entries: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest neighbours of each vector, among those sharing a feature with it.

    `entries` has one row per owner (a bigint vector id) and feature, with a positive weight.
    """
    vectors = _blocked_unit_vectors(checkpoint(entries))
    local_matches = checkpoint(
        vectors.groupBy("block").applyInArrow(
            lambda block: top_k_matches(k, block, block), MATCH_SCHEMA
        )
    )
    threshold = when(count("*") >= k, F.min(SIMILARITY)).alias("bar")
    with_threshold = vectors.join(
        local_matches.groupBy(OWNER).agg(threshold), OWNER, "left"
    ).fillna(0.0, ["bar"])
    candidates = checkpoint(_candidate_blocks(checkpoint(with_threshold)))

    # Salt each block's query vectors to limit task size, and replicate the block once per salt.
    num_salts = ceil(count("*") / _VISITORS_PER_TASK).alias("parties")
    salt_counts = Lookup(candidates.groupBy("block").agg(num_salts), ["block"])
    queries = salt_counts.attach(candidates, "inner").join(vectors.drop("block"), OWNER)
    queries = queries.withColumn("party", pmod(xxhash64(OWNER), "parties"))
    targets = salt_counts.attach(vectors.toDF(*vectors.columns), "inner")
    targets = targets.withColumn("party", explode(sequence(lit(0), col("parties") - 1)))
    cogrouped = queries.groupBy("block", "party").cogroup(
        targets.groupBy("block", "party")
    )
    cross_block_matches = cogrouped.applyInArrow(
        lambda query_batch, block: top_k_matches(k, query_batch, block), MATCH_SCHEMA
    )

    order = [-F.round(SIMILARITY, DECIMALS), NEIGHBOUR]
    nearest = top_n_per_group(
        local_matches.union(cross_block_matches), order, k, [OWNER], PLACE
    )
    return nearest.select(OWNER, PLACE, NEIGHBOUR, SIMILARITY)


def _blocked_unit_vectors(entries: DataFrame) -> DataFrame:
    """Build one L2-normalised sparse vector per owner and assign it to a block.

    Features are encoded as numeric ids. Features unique to one owner contribute to its norm and
    are then dropped.
    """
    norm = sqrt(F.sum(F.pow(WEIGHT, 2)))
    vector_stats, num_vectors = checkpoint_and_count(
        entries.groupBy(OWNER).agg(
            norm.alias("length"),
            F.max(struct(WEIGHT, FEATURE))[FEATURE].alias("strongest"),
            (F.max(WEIGHT) / norm).alias("strength"),
        )
    )
    block_size = min(_MAX_BLOCK_SIZE, 4 * math.isqrt(num_vectors) + 1)
    ordered = OrderedRows.of(
        vector_stats, ["strongest", "strength", OWNER], size=num_vectors
    )
    block_id = floor((col("position") - 1) / block_size).alias("block")
    numbered_stats = ordered.numbered("position")

    shared_features = count_by(entries, FEATURE, name="owners").where(col("owners") > 1)
    feature_ids = shared_features.select(
        FEATURE, monotonically_increasing_id().alias("number")
    )
    encoded = Lookup(feature_ids, [FEATURE]).attach(entries, "inner")
    vectors = encoded.groupBy(OWNER).agg(
        collect_list(struct("number", WEIGHT)).alias("list")
    )
    weights = transform(f"list.{WEIGHT}", lambda weight: weight / col("length"))
    return checkpoint(
        vectors.join(numbered_stats, OWNER).select(
            block_id,
            OWNER,
            col("list.number").alias("features"),
            weights.alias("weights"),
        )
    )


def _candidate_blocks(vectors: DataFrame) -> DataFrame:
    """Pair each owner with every other block that may contain a match above its threshold."""
    cones = checkpoint(vectors.groupBy("block").applyInArrow(cone, CONE_SCHEMA))
    batch_id = floor(col("block") / _CONES_PER_TASK)
    block_pairs = checkpoint(_candidate_block_pairs(cones).withColumn("lot", batch_id))
    batches = block_pairs.select(
        col("home").alias("own"), col("lot").alias("own_lot")
    ).distinct()
    query_groups = (
        vectors.withColumnRenamed("block", "own")
        .join(batches, "own")
        .groupBy("own", "own_lot")
    )
    cone_groups = block_pairs.join(cones, "block").groupBy("home", "lot")
    return query_groups.cogroup(cone_groups).applyInArrow(
        worthwhile_visits, VISIT_SCHEMA
    )


def _candidate_block_pairs(cones: DataFrame) -> DataFrame:
    """Return the block pairs where a vector in `home` may have a neighbour in `block`.

    By the triangle inequality, the angle between their axes is at most the `reach` of `home`
    plus the `radius` of `block`.
    """
    axes = cones.select(
        "block", "radius", "reach", inline(arrays_zip("features", "axis"))
    )
    query_axes = axes.drop("radius").withColumnsRenamed(
        {"block": "home", "axis": "home_axis"}
    )
    cosine = least(F.sum(col("axis") * col("home_axis")), lit(1.0))
    return (
        Lookup(axes.drop("reach"), ["features"])
        .attach(query_axes, "inner", where=col("home") != col("block"))
        .groupBy("home", "reach", "block", "radius")
        .agg(acos(cosine).alias("apart"))
        .where(col("apart") <= col("reach") + col("radius") + ANGLE_TOLERANCE)
        .select("home", "block")
    )
