"""Linking the classes that hold similar sets, exactly and without listing pairs.

Order all elements from rare to common. Two similar sets share so much that their rarest common
element comes early in both, in their *prefix* (Xiao et al., 2008). Sets that share nothing but a
popular passage have it at their end, and so never meet.

Sets of different classes with a common prefix element meet in an *arena*. An arena is cut into
tiles of bounded size, and each tile compares its sets by a matrix product and gives out just the
links that connect them. The largest class of an arena is never compared with itself.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from camtally.llm.arrays import find_sorted
from camtally.model import NODE, SOURCE, TARGET
from camtally.operators.components import COMPONENT
from camtally.operators.joins import Lookup
from camtally.sources.workspace import checkpoint, materialize

# A set's load is its number of passages, but no less than this.
_MIN_LOAD = 128

# The least load that is worth a tile's side, and the most that one takes.
_MIN_TILE_LOAD = 64 * _MIN_LOAD
_TILE_LOAD = 1024 * _MIN_LOAD

_PASSAGES_PER_PRODUCT = 1024
_ROUNDING_TOLERANCE = 1e-12


def find_cross_class_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs `source`, `target` that connect all classes whose sets reach a Jaccard `threshold`.

    `sets` is a stored table of `node`, its class `component`, and an array of distinct `elements`.
    """
    threshold -= _ROUNDING_TOLERANCE
    profiles = materialize(_build_overlap_profiles(sets, threshold))
    tiles = _assign_tiles(
        checkpoint(_assign_candidate_groups(profiles, threshold)), profiles
    )
    links = tiles.groupBy("arena", "row", "column").applyInArrow(
        lambda tile: _spanning_links(tile, threshold), f"{SOURCE} long, {TARGET} long"
    )
    return links.where(col(SOURCE) != col(TARGET))


def _meets_jaccard_threshold(overlap, size, other_size, threshold: float):
    """The Jaccard rule, for columns and for arrays."""
    return overlap * (1 + threshold) >= threshold * (size + other_size)


def _spans_classes() -> Column:
    return (F.min(COMPONENT) != F.max(COMPONENT)).alias("spans_classes")


def _build_overlap_profiles(sets: DataFrame, threshold: float) -> DataFrame:
    """The sets that share enough with other classes, each with the `passages` that it shares.

    A passage stands for the `length` elements that occur in exactly the same sets. Its `rest`
    counts the set's shared elements from there on.
    """
    members = sets.withColumn("size", F.size("elements")).select(
        NODE, COMPONENT, "size", explode("elements").alias("element")
    )
    passages = (
        members.groupBy("element")
        .agg(
            F.count("*").alias("frequency"),
            bit_xor(xxhash64(NODE)).alias("holders"),
            _spans_classes(),
        )
        .where("spans_classes")
        .groupBy("holders", "frequency")
        .agg(F.min("element").alias("element"), F.count("*").alias("length"))
        .drop("holders")
    )
    from_the_end = Window.partitionBy(NODE).orderBy(desc("frequency"), "element")
    return (
        Lookup(passages, ["element"])
        .attach(members, "inner")
        .withColumn("rest", F.sum("length").over(from_the_end))
        .groupBy(NODE, COMPONENT, "size")
        .agg(collect_list(struct("element", "length", "rest")).alias("passages"))
        .where(array_max("passages.rest") >= threshold * col("size"))
    )


def _assign_candidate_groups(profiles: DataFrame, threshold: float) -> DataFrame:
    """Which sets meet in which `arena`.

    An element's arena is named after its fullest holder. The many elements of a family of near
    copies mostly agree in that, so the family meets about once.
    """
    size, rest = col("size"), col("rest")
    prefix = F.filter("passages", lambda passage: passage["rest"] >= threshold * size)
    loaded = profiles.withColumn("load", greatest(F.size("passages"), lit(_MIN_LOAD)))
    prefixes = loaded.select(NODE, COMPONENT, size, "load", inline(prefix))
    arena = F.max(struct(rest, NODE))[NODE].alias("arena")
    elements = prefixes.groupBy("element").agg(
        arena, F.min(size).alias("least"), _spans_classes()
    )
    return (
        Lookup(elements.where("spans_classes"), ["element"])
        .attach(
            prefixes,
            "inner",
            where=_meets_jaccard_threshold(rest, size, col("least"), threshold),
        )
        .select("arena", NODE, COMPONENT, "load")
        .distinct()
    )


def _assign_tiles(seats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deal all sets of an arena into columns, and those outside its largest class into rows too.

    A tile is about twice as wide as high at most, so a large class with a few outsiders is spread
    over many small ones.
    """
    total = F.sum("load")
    outsiders = total - F.max("load")
    side = least(greatest(2 * outsiders, lit(_MIN_TILE_LOAD)), lit(_TILE_LOAD))
    grids = (
        seats.groupBy("arena", COMPONENT)
        .agg(total.alias("load"))
        .groupBy("arena")
        .agg(
            max_by(COMPONENT, "load").alias("majority"),
            ceil(outsiders / side).alias("rows"),
            ceil(total / side).alias("columns"),
        )
        .where(col("rows") > 0)
    )

    def place(row: Column, column: Column, is_row: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_row).alias("is_row")
        )

    own_row, own_column = (pmod(xxhash64(NODE), count) for count in ("rows", "columns"))
    rows, columns = (sequence(lit(0), col(count) - 1) for count in ("rows", "columns"))
    down = transform(rows, lambda row: place(row, own_column, False))
    across = transform(columns, lambda column: place(own_row, column, True))
    places = when(col(COMPONENT) == col("majority"), down).otherwise(
        concat(down, across)
    )
    seated = Lookup(grids, ["arena"]).attach(seats, "inner")
    sets = profiles.select(NODE, "size", "passages.element", "passages.length")
    return seated.join(sets, NODE).select(
        "arena", COMPONENT, "size", "element", "length", inline(places)
    )


def _spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each row to every group of columns that it is similar to, and merge those groups."""
    is_row = tile["is_row"].to_numpy()
    rows = tile.filter(is_row)
    columns = tile.filter(~is_row)
    sizes = rows["size"].to_numpy()[:, None], columns["size"].to_numpy()
    is_similar = _meets_jaccard_threshold(
        _intersection_sizes(rows, columns), *sizes, threshold
    )
    groups = columns[COMPONENT].to_numpy().copy()
    sources = []
    targets = []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        reached = np.unique(groups[is_similar[row]]).tolist()
        sources += [rows[COMPONENT][row].as_py()] * len(reached)
        targets += reached
        groups[np.isin(groups, reached[1:])] = reached[0]
    return pa.table(
        {SOURCE: pa.array(sources, pa.int64()), TARGET: pa.array(targets, pa.int64())}
    )


def _intersection_sizes(rows: pa.Table, columns: pa.Table) -> np.ndarray:
    """The number of elements that each set of `rows` shares with each set of `columns`."""

    def flat(side: pa.Table, name: str) -> np.ndarray:
        return side[name].combine_chunks().flatten().to_numpy()

    def matrices(side: pa.Table):
        owners = side["element"].combine_chunks().value_parent_indices().to_numpy()
        parts, places = np.divmod(find_sorted(common, flat(side, "element")), width)
        for part in range(-(-len(common) // width)):
            matrix = np.zeros((len(side), width))
            chosen = parts == part
            matrix[owners[chosen], places[chosen]] = flat(side, "length")[chosen]
            yield matrix

    common = np.intersect1d(flat(rows, "element"), flat(columns, "element"))
    width = min(len(common), _PASSAGES_PER_PRODUCT) or 1
    overlaps = np.zeros((len(rows), len(columns)))
    for left, right in zip(matrices(rows), matrices(columns), strict=True):
        overlaps += left @ np.sign(right).T
    return overlaps
