"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return unmodified rows of `documents`, preserving any extra columns regardless
of name. Texts are never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from camtally.llm.decontamination import decontaminate
from camtally.llm.jobs import SOURCE_WEIGHTS, store_and_list_tokens
from camtally.llm.language_id import filter_by_language_score, train_language_model
from camtally.llm.mixing import mix_sources, round_robin_weights
from camtally.llm.near_dedup import drop_near_duplicates
from camtally.sources.tables import read_table
from camtally.sources.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` are excluded
    from training but still classified, and duplicate rows are kept or dropped together. If every
    `lang` is null, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The lowest id is kept (nulls last), with ties broken by the lowest text digest. Identical rows
    are reduced to one, and null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Texts with fewer than five words, including null and empty ones, are always kept. Benchmark
    items with fewer than five words are ignored. Duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights.

    Null is treated as a separate source, and a null or empty text has size 0. Rows with the same
    id and source get the same number of copies, at most three each. Sources with no words are
    dropped.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids as ORC files and return each row's position in them.

    Rows are ordered by id (nulls last), and all duplicates are written. A null or empty text
    produces only the end-of-text token id.
    """
    return store_and_list_tokens(docs, output)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory.

    Token ids are written to the new directory `output`, by default under the shared directory.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(final_stage(spark, docs, sf_dir, output))
