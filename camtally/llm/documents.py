"""Corpus column definitions, and helpers for passing a caller's other columns through operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

DOC_ID = "doc_id"
TEXT = "text"
DIGEST = "digest"

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = (DOC_ID, DIGEST)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW = "row"


def sanitized_text() -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(TEXT), lit("")))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def corpus_order(*tiebreakers: str) -> Column:
    """Return a document sort key: id (nulls last), digest, then the `tiebreakers` columns."""
    return struct(col(DOC_ID).isNull().alias("lacks_id"), *DOCUMENT_KEY, *tiebreakers)


def pack_rows(docs: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack each row into a struct and add `temp_cols`, avoiding column name collisions."""
    return docs.select(
        struct("*").alias(_ROW), *(c.alias(name) for name, c in temp_cols.items())
    )


def packed_col(name: str) -> Column:
    """Reference an original column after `pack_rows`."""
    return col(_ROW)[name]


def unpack_rows(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by `pack_rows`, adding or overwriting `result_cols`."""
    row = col(_ROW)
    for name, result_col in result_cols.items():
        row = row.withField(name, result_col)
    return packed_df.select(row.alias(_ROW)).select(f"{_ROW}.*")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of `struct_col` as a top-level column."""
    packed_df = pack_rows(docs, result=struct_col)
    field_names = packed_df.schema["result"].dataType.names
    return unpack_rows(packed_df, **{name: col("result")[name] for name in field_names})


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the zero-based `line_numbers` from `text`. A null array leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Passing the lines as a lambda argument splits the text once instead of once per line.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(line_numbers.isNull(), text).otherwise(filtered_text)
