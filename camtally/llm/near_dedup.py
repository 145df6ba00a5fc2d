"""Group near-duplicates into classes by the weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Exact duplicates
   collapse into one node.
2. Nodes that share a band form a bucket. Compare each node with its bucket's hub, and add an edge
   if their similarity meets the threshold. The connected components are the classes.
3. A bucket is resolved if all its non-hub nodes are now in one class. Nodes in the remaining
   buckets go through an exact similarity join to find the missing edges (`prefix_filter`).

The classes therefore cover every edge that an all-pairs comparison within each bucket would find.
However, a bucket is never collected into a single task, and the cost of a group of near-duplicates
is linear in its size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from camtally.llm.bag_minhash import Shingler, band_hashes, compute_signatures
from camtally.llm.blocks import block_slices, make_list_array, map_texts
from camtally.llm.documents import (
    DIGEST,
    DOC_ID,
    DOCUMENT_KEY,
    TEXT,
    corpus_order,
    pack_rows,
    unpack_rows,
    sanitized_text,
)
from camtally.llm.prefix_filter import find_cross_class_links
from camtally.model import NODE, SOURCE, TARGET
from camtally.operators.components import COMPONENT, connected_components
from camtally.operators.joins import Lookup
from camtally.sources.workspace import checkpoint_and_count, materialize

_BUCKET = "bucket"


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts match at a similarity of at least `threshold`, on shingles of `shingle_words` words.

    With the default bands, a pair at the threshold shares no band with probability 3e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"the threshold must be a share, and all sizes positive: {self}"
            )


def near_duplicate_classes(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` (in rows) and `is_duplicate` for every row.

    A class contains texts that match directly or transitively. Its first document, ordered by id
    with nulls last, provides the class id and is not marked as a duplicate. Case and whitespace
    differences are ignored. Texts shorter than a shingle match only if they have the same words,
    so null, empty and blank texts form one class.
    """
    bucketed = _compute_lsh_buckets(docs, config)
    canonical_doc = coalesce("first", corpus_order())
    return _with_classes(bucketed, docs, config).select(
        DOC_ID,
        canonical_doc[DOC_ID].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (canonical_doc != corpus_order()).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one unchanged row per class: its first document, deduplicated if repeated."""
    duplicate_keys = Lookup(
        _with_classes(_compute_lsh_buckets(docs, config), docs, config)
        .where(col("first").isNotNull())
        .groupBy(*DOCUMENT_KEY, (col("first") == corpus_order()).alias("stays"))
        .count()
        .where(~col("stays") | (col("count") > 1)),
        DOCUMENT_KEY,
    )
    packed = pack_rows(docs, doc_id=col(DOC_ID), digest=_digest())
    deduped = duplicate_keys.attach_to_wide(packed, "left_anti")
    repeated_canonical = Lookup(duplicate_keys.rows.where("stays"), DOCUMENT_KEY)
    if not repeated_canonical.is_empty:
        deduped = deduped.union(
            repeated_canonical.attach_to_wide(packed, "left_semi").dropDuplicates(
                [DIGEST]
            )
        )
    return unpack_rows(deduped)


def _digest() -> Column:
    """Hash the text for equality checks. A 64-bit digest would risk collisions in a large corpus."""
    return unhex(md5(sanitized_text()))


def _compute_lsh_buckets(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Materialize the id, digest and LSH `buckets` of every row."""

    def init_task():
        shingler = Shingler(config.shingle_words)

        def compute_buckets(texts: pa.Array) -> pa.Array:
            signatures = compute_signatures(
                *shingler.bags(texts), config.bands * config.band_size
            )
            hashes = band_hashes(signatures, config.bands)
            return make_list_array(hashes.values.view(np.int64), hashes.offsets)

        return compute_buckets

    buckets = map_texts(init_task, "array<long>").alias("buckets")
    return materialize(docs.select(DOC_ID, _digest().alias(DIGEST), buckets))


def _with_classes(
    bucketed: DataFrame, docs: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return each row's key with its class's `first` document and `class_size` (null for singletons)."""
    nodes = materialize(
        bucketed.groupBy(DIGEST)
        .agg(
            F.min(DOC_ID).alias(DOC_ID),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn(NODE, monotonically_increasing_id())
    )
    components = _components(nodes, docs, config)
    labelled = materialize(_with_component_ids(nodes.drop("buckets"), components))
    classes = (
        labelled.groupBy(COMPONENT)
        .agg(F.min(corpus_order()).alias("first"), F.sum("copies").alias("class_size"))
        .where(col("class_size") > 1)
    )
    class_members = Lookup(classes, [COMPONENT]).attach(labelled, "inner")
    class_by_digest = Lookup(
        class_members.select(DIGEST, "first", "class_size"), [DIGEST]
    )
    return class_by_digest.attach(bucketed.drop("buckets"))


def _components(nodes: DataFrame, docs: DataFrame, config: NearDedupConfig) -> Lookup:
    members = _bucket_members(nodes)
    texts = _fetch_node_texts(nodes.join(members.select(NODE).distinct(), NODE), docs)

    # Use the node with the largest total bucket size as the hub, since it is likely the original.
    hub = F.max(struct("company", DOC_ID, NODE))[NODE].alias("hub")
    hubs = Lookup(members.groupBy(_BUCKET).agg(hub), [_BUCKET])
    spokes = materialize(hubs.attach(members, "inner").where(col(NODE) != col("hub")))
    pairs = spokes.select(
        least(NODE, "hub").alias(SOURCE), greatest(NODE, "hub").alias(TARGET)
    )
    components = Lookup(
        connected_components(_verify_candidate_pairs(pairs.distinct(), texts, config)),
        [NODE],
    )

    unresolved = Lookup(
        _unresolved_nodes(_with_component_ids(spokes, components)), [NODE]
    )
    if unresolved.is_empty:
        return components
    sets = unresolved.attach_to_wide(texts.rows, "inner").select(
        NODE, COMPONENT, _weighted_shingle_elements(config)
    )
    edges, edge_count = checkpoint_and_count(
        find_cross_class_links(materialize(sets), config.threshold)
    )
    if not edge_count:
        return components
    return Lookup(connected_components(edges.union(components.rows)), [NODE])


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, each with its total bucket size as `company`."""
    members = nodes.select(NODE, DOC_ID, explode("buckets").alias(_BUCKET))
    shared_buckets = Lookup(
        members.groupBy(_BUCKET).count().where(col("count") > 1), [_BUCKET]
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy(NODE)).alias("company")
    return materialize(
        shared_buckets.attach(members, "inner").select(
            *members.columns, total_bucket_size
        )
    )


def _fetch_node_texts(nodes: DataFrame, docs: DataFrame) -> Lookup:
    """Rescan the corpus and materialize the text of each given node."""
    keyed = docs.select(DOC_ID, _digest().alias(DIGEST), sanitized_text().alias(TEXT))
    matched = Lookup(nodes.select(*DOCUMENT_KEY, NODE), DOCUMENT_KEY).attach_to_wide(
        keyed, "inner"
    )
    return Lookup(matched.select(NODE, TEXT).distinct(), [NODE], store=materialize)


def _with_component_ids(df: DataFrame, components: Lookup) -> DataFrame:
    return components.attach(df).withColumn(COMPONENT, coalesce(COMPONENT, NODE))


def _unresolved_nodes(spokes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another class they have not been compared with."""
    is_mixed = (F.min(COMPONENT) != F.max(COMPONENT)).alias("is_mixed")
    mixed_buckets = Lookup(
        spokes.groupBy(_BUCKET).agg(is_mixed).where("is_mixed"), [_BUCKET]
    )
    return mixed_buckets.attach(spokes, "left_semi").select(NODE, COMPONENT).distinct()


def _weighted_shingle_elements(config: NearDedupConfig) -> Column:
    def init_task():
        shingler = Shingler(config.shingle_words)

        def compute_elements(texts: pa.Array) -> pa.Array:
            elements = shingler.levels(texts)
            return make_list_array(elements.values.view(np.int64), elements.offsets)

        return compute_elements

    return map_texts(init_task, "array<long>").alias("elements")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: Lookup, config: NearDedupConfig
) -> DataFrame:
    """Return the node pairs whose exact weighted Jaccard similarity meets the threshold."""

    def compute_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        shingler = Shingler(config.shingle_words)
        scores = []
        for block in block_slices(left, right):
            left_sets = shingler.levels(left[block])
            right_sets = shingler.levels(right[block])
            for row in range(len(left_sets)):
                overlap = len(
                    np.intersect1d(left_sets[row], right_sets[row], assume_unique=True)
                )
                scores.append(
                    overlap / (len(left_sets[row]) + len(right_sets[row]) - overlap)
                )
        return pa.array(scores, pa.float64())

    pairs, pair_count = checkpoint_and_count(pairs)
    if not pair_count:
        return pairs
    with_source_text = texts.attach(pairs, "inner", on=[SOURCE]).withColumnRenamed(
        TEXT, "source_text"
    )
    with_both_texts = texts.attach(with_source_text, "inner", on=[TARGET], like=pairs)
    similarity = arrow_udf(compute_jaccard, "double").asNondeterministic()(
        "source_text", TEXT
    )
    return with_both_texts.where(similarity >= config.threshold).select(SOURCE, TARGET)
