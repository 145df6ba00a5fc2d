"""Item label normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    lit,
    lower,
    reflect,
    regexp_replace,
    trim,
)

# Spark has no Unicode normalization function, but bundles this ICU class for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalized_label(item_col: str) -> Column:
    """Normalize a label to lowercase Unicode NFC, trimming and collapsing whitespace.

    Null becomes an empty string. The UNICODE collation makes lowercasing locale-independent.
    """
    text = coalesce(item_col, lit(""))
    composed = reflect(lit(_NORMALIZER), lit("compose"), text, lit(False))
    lowercased = collate(lower(collate(composed, "UNICODE")), "UTF8_BINARY")
    return trim(regexp_replace(lowercased, r"[ \t\r\n]+", " "))
