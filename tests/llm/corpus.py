"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' intermediate columns, plus names that need quoting.
COLLIDING_COLUMNS = (
    "row result digest count lines line host numbers size weight node component buckets first "
    "matches found findings feature order origin shard ids copy _salt _right_doc_id"
).split() + ["with.dot", "with space"]


def words(seed: int, num_words: int) -> list[str]:
    """Generate seeded random words. Duplicates are possible but unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopé", k=6)) for _ in range(num_words)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (900, None, "en", "a"),
    (901, "", None, None),
    (902, " \t\r\n\n ", "en", ""),
    (None, generate_text(903, 30), "en", "a"),
    (None, None, None, None),
    (904, generate_text(904, 30), "en", "a"),
    (904, generate_text(904, 30), "en", "a"),
    (904, generate_text(905, 30), "en", None),
    (-(2**63), "İstanbul ΣΟΦΟΣ é 漢字 😀 x\x1cy\0z <|endoftext|> it's 3½", "xx", "é"),
    (
        2**63 - 1,
        "\n".join(generate_text(1000 + line, 900) for line in range(100)),
        "en",
        "a",
    ),
    (906, "w" * 100_000, "en", "a"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, language, source) tuples."""
    return create_df(
        spark, [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows], SCHEMA
    )


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    colliding_df = result.select(*(f"`{name}`" for name in COLLIDING_COLUMNS))
    assert set(map(tuple, colliding_df.collect())) == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }
