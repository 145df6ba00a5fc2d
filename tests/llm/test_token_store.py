"""Test the ORC round trip of token IDs against the tokenizers library."""

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from camtally.llm.byte_encoder import ByteEncoder
from camtally.llm.token_store import (
    OrcLayout,
    ids_checksum,
    read_token_store,
    write_token_store,
)
from camtally.llm.tokenizer_files import read_definition, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import sort_rows, explain_plan


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids + [0] for encoding in encodings]


def test_cached_encoding_matches_full_text_tokenization(path):
    fragments = [
        "a",
        "the",
        "'s",
        "'",
        ".",
        ",",
        "!?",
        "7",
        "é",
        "漢",
        "😀",
        "<|endoftext|>",
        "\0",
    ]
    fragments += [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u180e",
        "\u3000",
    ]
    rng = random.Random(2)
    encode = ByteEncoder(read_definition(path), 0, cache_bytes=5000)
    for _ in range(8):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)
        ]
        assert encode(pa.array(texts)).to_pylist() == reference_token_ids(path, texts)
    assert encode(pa.array(["", ""])).to_pylist() == [[0], [0]]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, path, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, generate_text(n, n)) for n in range(60, 0, -1)] + EDGE_CASE_ROWS
    write_token_store(with_colliding_columns(documents(session, rows)), tmp_path, path)

    stored_df = read_token_store(session, tmp_path).withColumn(
        "crc", ids_checksum("ids")
    )
    actual = stored_df.orderBy("start").collect()
    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(path, [row[1] or "" for row in rows]),
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert all(
        r.crc == zlib.crc32(struct.pack(f"<{r.n_tokens}I", *r.ids)) for r in actual
    )

    files = sorted((tmp_path / "ids").glob("*.orc"))
    file_doc_ids = [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ]
    sorted_doc_ids = sorted((row[0] for row in rows), key=lambda n: (n is None, n))
    assert (
        len(files) > 1
        and file_doc_ids == [row.doc_id for row in actual] == sorted_doc_ids
    )


def test_stripes_and_bloom_filters_let_lookups_skip_most_rows(spark, path, tmp_path):
    layout = OrcLayout(stripe_bytes=2**15, rows_per_index_entry=1000)
    docs = documents(spark, [(2 * n, generate_text(n % 50, 20)) for n in range(6000)])
    write_token_store(docs, tmp_path, path, layout=layout)
    files = [orc.ORCFile(file) for file in (tmp_path / "ids").glob("*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }

    def count_scanned_rows(doc_id):
        query = spark.read.orc(f"{tmp_path}/ids").where(f"doc_id = {doc_id}")
        query.collect()
        scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID is within an index entry's min/max range, so only the Bloom filter can exclude it.
    assert 0 < count_scanned_rows(5000) <= 1024 and count_scanned_rows(5001) == 0
    result = read_token_store(spark, tmp_path, doc_ids=[2, 5001])
    assert "In(doc_id" in explain_plan(result)
    (first_doc_tokens,) = reference_token_ids(path, [generate_text(0, 20)])
    assert [(row.doc_id, row.start) for row in result.collect()] == [
        (2, len(first_doc_tokens))
    ]


def test_rejects_existing_store_and_unsupported_tokenizer(spark, path, tmp_path):
    docs = documents(spark, [(1, "text")])
    (tmp_path / "ids").mkdir()
    with pytest.raises(Exception, match="already exists"):
        write_token_store(docs, tmp_path, path)
    with pytest.raises(ValueError, match="byte-level"):
        write_token_store(docs, tmp_path, tokenizer_path("word_bpe_49k.json"))
