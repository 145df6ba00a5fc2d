"""Mix sources to target weights by downsampling or upsampling documents.

Sizes are aggregated per source on the map side and the sampling rates are joined back, so a source
that dominates the corpus does not cause skew. The number of sources is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from camtally.functions.draws import DEFAULT_SEED, random_bernoulli
from camtally.llm.documents import (
    DOC_ID,
    pack_rows,
    packed_col,
    unpack_rows,
    word_count,
)
from camtally.operators.joins import Lookup
from camtally.operators.ordering import OrderedRows
from camtally.sources.workspace import checkpoint, materialize

SOURCE = "source"

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings. Each document is sampled at most `max_repeats` times.

    Sampling variance can leave a small source far from its target. Each source therefore tries
    `seeds` consecutive seeds, starting at `first_seed`, and uses the one with the smallest error.
    """

    max_repeats: int = 3
    first_seed: int = DEFAULT_SEED
    seeds: int = 32

    def __post_init__(self):
        if self.max_repeats < 1 or self.seeds < 1:
            raise ValueError(f"a mix needs at least one repeat and one seed: {self}")


def weights_by_name(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Assign weights by source name, defaulting to `others` for each unlisted source."""
    _validate_weights([*weights.values(), others])

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col(SOURCE) == name, float(weight)) for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = OrderedRows.of(sources, [col(SOURCE).isNull(), SOURCE]).numbered(
            "place"
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.withColumn("weight", lit(list(map(float, weights)))[index]).drop(
            "place"
        )

    return add_weights


def source_targets(
    sizes: DataFrame, weighting: Weighting, max_repeats: int = 3
) -> DataFrame:
    """Allocate the total `size` across sources, returning `source`, `source_size` and `target`.

    Each target is capped at `max_repeats` times the source's size. The excess is redistributed
    to the remaining sources by weight until none exceeds its cap.
    """
    totals = sizes.groupBy(SOURCE).agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    sources = checkpoint(weighting(totals))
    cap = max_repeats * col("source_size")
    weight = col("weight")

    # Water-filling: the size per unit of weight only increases, and converges once no further
    # source reaches its cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_size = F.sum(col("source_size") - when(is_capped, cap).otherwise(0))
        new_scale = sources.agg(
            try_divide(remaining_size, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            break
        scale = new_scale
    return sources.select(
        SOURCE, "source_size", least(weight * scale, cap).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

    A source's sampling rate is its target divided by its size. Each row gets `floor(rate)` copies,
    plus one with probability equal to the fractional part, based on a hash of its id. `size`
    measures a document and defaults to its word count. Null sizes count as 0, and a source of size
    0 gets no copies. Null is treated as a separate source. Duplicate rows are all counted, and
    rows with the same id get the same random draw.
    """
    plan = _build_mix_plan(docs, weighting, size, config)
    return unpack_rows(
        plan, **{name: col(name) for name in ("source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Return each row unchanged, repeated by the number of `copies` from `plan_mix`."""
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_rows(
        _build_mix_plan(docs, weighting, size, config).withColumn(
            "copy", exploded_copies
        )
    )


def _build_mix_plan(
    docs: DataFrame, weighting: Weighting, size: Column | None, config: MixConfig
) -> DataFrame:
    size = word_count() if size is None else size
    sizes = materialize(docs.select(DOC_ID, SOURCE, size.alias("size")))
    targets = Lookup(source_targets(sizes, weighting, config.max_repeats), [SOURCE])
    exploded_seeds = explode(
        lit(list(range(config.first_seed, config.first_seed + config.seeds)))
    )
    size_error = F.abs(F.sum(_copy_count(col(DOC_ID)) * col("size")) - col("target"))
    best_seeds = (
        targets.attach(sizes)
        .withColumn("seed", exploded_seeds)
        .groupBy(*targets.rows.columns, "seed")
        .agg(size_error.alias("miss"))
        .groupBy(*targets.rows.columns)
        .agg(F.min(struct("miss", "seed"))["seed"].alias("seed"))
    )
    joined = Lookup(best_seeds, [SOURCE]).attach(
        pack_rows(docs, source=col(SOURCE)), like=sizes
    )
    return joined.withColumn("copies", _copy_count(packed_col(DOC_ID)))


def _copy_count(doc_id: Column) -> Column:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    has_extra_copy = random_bernoulli(rate - floor(rate), 0, "mix", "seed", doc_id)
    return floor(rate) + has_extra_copy.cast("long")


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError(
            f"weights must not be negative, and one must be positive: {weights}"
        )
