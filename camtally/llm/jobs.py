"""Jobs that run the corpus operators on a directory of tables with production settings.

The input tables are `documents` (`doc_id`, `text`, `lang`, `source`), `benchmark` (`item_id`,
`text`) and `labels` (`doc_id`, `quality`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from camtally.llm.boilerplate import remove_boilerplate
from camtally.llm.decontamination import find_benchmark_items
from camtally.llm.documents import DOC_ID, TEXT, word_count
from camtally.llm.language_id import identify_language, train_language_model
from camtally.llm.line_dedup import remove_repeated_runs
from camtally.llm.mixing import SOURCE, plan_mix, round_robin_weights
from camtally.llm.near_dedup import near_duplicate_classes
from camtally.llm.quality_classifier import train_classifier, with_quality_score
from camtally.llm.secret_scan import SECRET_PATTERNS, RANDOM, find_secrets
from camtally.llm.text_statistics import is_short_or_repetitive, with_text_statistics
from camtally.llm.token_counts import with_token_counts
from camtally.llm.token_store import ids_checksum, read_token_store, write_token_store
from camtally.llm.tokenizer_files import tokenizer_path
from camtally.sources.tables import read_table
from camtally.sources.workspace import materialize, new_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its containment score."""
    return find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if they pass the base rule and are not mostly source boilerplate."""
    stats_df = with_text_statistics(read_table(spark, data_dir, "documents"))
    return remove_boilerplate(stats_df, host=SOURCE).select(
        DOC_ID,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        is_short_or_repetitive().alias("base_failed"),
        (~is_short_or_repetitive() & ~col("depleted")).alias("kept"),
        "n_lines_removed",
        "n_words_removed",
        col(TEXT).alias("clean_text"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = with_token_counts(
        docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select(DOC_ID, "n_bytes", "n_tokens", over_limit)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as ORC files and return a summary of each written row."""
    return store_and_list_tokens(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def store_and_list_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each row's offset, token count and checksum.

    `output` must not already contain a store. It defaults to a new shared workspace directory.
    """
    output_dir = output or new_folder(docs.sparkSession, "tokens")
    write_token_store(
        docs, output_dir, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    )
    tokens_df = read_token_store(docs.sparkSession, output_dir)
    return tokens_df.select(
        DOC_ID, "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select(DOC_ID, TEXT)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        docs, train_language_model(docs.where(~held_out))
    )
    return predictions_df.select(
        DOC_ID, held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    scored_df = with_quality_score(docs, model)
    return scored_df.select(DOC_ID, held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix with round-robin source weights 5, 2, 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(docs.select(DOC_ID, SOURCE, word_count().alias("size")))
    plan_df = plan_mix(sizes_df, round_robin_weights(SOURCE_WEIGHTS), col("size"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        DOC_ID, "size", "source_size", "target", sampled_words, SOURCE, "copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts and spans per document, with a digest of the pattern-matched spans."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        DOC_ID,
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_secrets(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_secrets(*SECRET_PATTERNS, RANDOM)).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id modulo `of` equals `fold`. Null ids are in no fold."""
    return (crc32(col(DOC_ID).cast("string")) % of).eqNullSafe(fold)
