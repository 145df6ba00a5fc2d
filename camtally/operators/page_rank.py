"""PageRank of a directed graph, given as a table of weighted edges."""

from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from camtally.model import NODE, SOURCE, TARGET, WEIGHT
from camtally.operators.joins import Lookup
from camtally.sources.workspace import checkpoint_measured

SCORE = "score"

_STEPS_PER_CHECKPOINT = 6

# Nodes with a higher out-degree are hubs, whose edges are salted to spread them across tasks.
_EDGES_PER_PART = 100_000


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each node's PageRank to within the relative error `tolerance`. Scores average 1.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes. This only
    scales the solution, so their score is dropped while iterating and the result is normalised.

    If no node's residual exceeds e * (1 - damping), no score has a relative error above e, or
    about twice that after normalisation. Iteration continues until this bound is met.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    transitions, has_hubs = checkpoint_measured(
        _build_transition_edges(edges, damping), F.max("part") > 0
    )
    step = _make_step_function(transitions, damping, has_hubs)
    scores = transitions.where(col("own_parts").isNotNull()).select(
        col(TARGET).alias(NODE), col("own_parts").alias("parts"), lit(1.0).alias(SCORE)
    )
    step_sizes = _step_sizes(damping)
    while True:
        for step_size in islice(step_sizes, _STEPS_PER_CHECKPOINT):
            scores = step(scores, step_size)
        metrics = array(F.max(F.abs("residual")), avg(SCORE))
        scores, (residual, mean) = checkpoint_measured(scores, metrics)
        if residual is None or residual <= (1 - damping) * tolerance / (2 + tolerance):
            return scores.select(NODE, (col(SCORE) / lit(mean)).alias(SCORE))


def _step_sizes(damping: float) -> Iterator[float]:
    """Return the relaxation factor for each iteration, where 1 is plain power iteration.

    Two error modes decay slowly. Two large initial steps speed up the flow of score into rank
    sinks (closed groups of nodes). All later steps are under-relaxed, which damps oscillation
    between nodes that link to each other and converges from any starting point.
    """
    return chain([1 / (1 - damping), 1 / (1 - 0.92 * damping)], repeat(0.8))


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return the edges with their salt (`part`) and damped transition probability (`share`).

    Every node also gets a zero-weight self-loop, which makes its current score and its number
    of salts available to each iteration.
    """
    endpoints = edges.select(SOURCE, WEIGHT).union(edges.select(TARGET, lit(None)))
    num_salts = (floor(count(WEIGHT) / _EDGES_PER_PART) + 1).alias("own_parts")
    nodes = Lookup(
        endpoints.groupBy(SOURCE).agg(F.sum(WEIGHT).alias("outflow"), num_salts),
        [SOURCE],
    )
    transitions = nodes.attach(edges).select(
        SOURCE,
        TARGET,
        pmod(xxhash64(TARGET), col("own_parts")).alias("part"),
        (damping * col(WEIGHT) / col("outflow")).alias("share"),
        lit(None).alias("own_parts"),
    )
    return transitions.union(
        nodes.rows.select(SOURCE, SOURCE, lit(0), lit(0.0), "own_parts")
    )


def _make_step_function(
    transitions: DataFrame, damping: float, has_hubs: bool
) -> Callable[[DataFrame, float], DataFrame]:
    """Return a function that computes the next scores from the current scores and a step size.

    Without hubs, a step needs one shuffle because the scores retain the partitioning of the
    previous step's aggregation.
    """
    current_score = F.max(when(col("own_parts").isNotNull(), col(SCORE)))
    residual = (1 - damping) + F.sum(col("share") * col(SCORE)) - current_score
    state_aggs = F.max("own_parts").alias("parts"), residual.alias("residual")

    def step(scores: DataFrame, step_size: float) -> DataFrame:
        sources = scores.withColumnRenamed(NODE, SOURCE)
        join_keys = [SOURCE]
        if has_hubs:
            salt = explode(sequence(lit(0), col("parts") - 1))
            sources = sources.withColumn("part", salt)
            join_keys = [SOURCE, "part"]
        contributions = transitions.join(sources.hint("merge"), join_keys).groupBy(
            col(TARGET).alias(NODE)
        )
        return contributions.agg(
            (current_score + step_size * residual).alias(SCORE), *state_aggs
        )

    return step
