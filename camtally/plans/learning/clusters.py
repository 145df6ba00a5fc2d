"""K-means clustering of locations by item distribution."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from camtally.functions.draws import DEFAULT_SEED
from camtally.model import COUNT, ITEM, LOCATION
from camtally.operators.counting import unique_pair_counts
from camtally.operators.ranking import most_frequent_values
from camtally.sources.tables import read_detections
from camtally.sources.workspace import checkpoint_and_count

_CLUSTER = "cluster_no"
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 1000

# Initial centroids are sampled per partition, so reproducibility needs deterministic partitioning.
_MIN_PARTITIONS = 4
_PAIRS_PER_PARTITION = 2_000_000


def compute_item_shares(detections: DataFrame, item_count: int = 40) -> DataFrame:
    """Compute each location's unique detection count and the shares of the overall top items."""
    counts, pair_count = checkpoint_and_count(unique_pair_counts(detections))
    items = [
        item
        for (item,) in most_frequent_values(
            counts, ITEM, item_count, weight=COUNT
        ).collect()
    ]
    shares = [
        F.sum(when(col(ITEM) == item, col(COUNT)).otherwise(0)) / F.sum(COUNT)
        for item in items
    ]
    item_shares = counts.groupBy(LOCATION).agg(
        F.sum(COUNT).alias(COUNT), array(*shares or [lit(0.0)]).alias("mix")
    )
    num_partitions = _MIN_PARTITIONS + pair_count // _PAIRS_PER_PARTITION
    return item_shares.repartition(num_partitions, LOCATION).sortWithinPartitions(
        LOCATION
    )


def cluster_locations(
    detections: DataFrame,
    num_clusters: int = 8,
    seed: int = DEFAULT_SEED,
    max_iterations: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Assign each location to a cluster and compute its Euclidean distance from the centroid.

    Raises RuntimeError if the best model does not converge in fewer than `max_iterations`.
    """
    item_shares, location_count = checkpoint_and_count(compute_item_shares(detections))
    if location_count == 0:
        return item_shares.select(
            LOCATION, COUNT, lit(0).alias(_CLUSTER), lit(0.0).alias("distance")
        )
    features = item_shares.withColumn("features", array_to_vector(col("mix")))
    model = _fit_best_model(features, num_clusters, seed, max_iterations)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"the clusters have not settled after {max_iterations} iterations"
        )
    predictions = model.transform(features)

    centroids = (
        predictions.select(_CLUSTER, posexplode("mix").alias("at", "share"))
        .groupBy(_CLUSTER, "at")
        .agg(avg("share").alias("share"))
        .groupBy(_CLUSTER)
        .agg(sort_array(collect_list(struct("at", "share")))["share"].alias("mean"))
    )
    squared_diffs = zip_with("mix", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return predictions.join(broadcast(centroids), _CLUSTER).select(
        LOCATION, COUNT, _CLUSTER, distance.alias("distance")
    )


def _fit_best_model(
    features: DataFrame, num_clusters: int, seed: int, max_iterations: int
) -> KMeansModel:
    """Return the lowest-cost of several parallel fits, as one run can hit a poor local optimum."""

    def fit(seed_offset: int) -> KMeansModel:
        k_means = KMeans(
            k=num_clusters, seed=seed + seed_offset, maxIter=max_iterations
        )
        return k_means.setPredictionCol(_CLUSTER).fit(features)

    with ThreadPoolExecutor(_NUM_INITIALIZATIONS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(features.sparkSession)(fit), seed_offset
            )
            for seed_offset in range(_NUM_INITIALIZATIONS)
        ]
    models = [future.result() for future in futures]
    return min(models, key=lambda model: round(model.summary.trainingCost, 6))


def location_clusters(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = 8,
    seed: int = DEFAULT_SEED,
    max_iterations: int = _MAX_ITERATIONS,
) -> DataFrame:
    """Cluster locations by their distribution of detected items."""
    return cluster_locations(
        read_detections(spark, data_dir), num_clusters, seed, max_iterations
    )
