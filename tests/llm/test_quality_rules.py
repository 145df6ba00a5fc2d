"""Test text statistics and boilerplate removal against pure-Python reference implementations."""

import random
import re
from collections import Counter

from camtally.llm import jobs
from camtally.llm.boilerplate import BoilerplateThresholds, remove_boilerplate
from camtally.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    split_words,
    with_colliding_columns,
)
from tests.support import assert_same_rows, explain_plan, collect_sorted, write_file

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference(spark):
    rng, fragments = random.Random(4), ["a ", "a ", "a\n", "é# ", "\n", "a\r\n", " \n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(90)
    ] + EDGE_CASE_ROWS
    docs = with_colliding_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "N_WORDS"
    )
    result = with_text_statistics(docs)
    expected = [(row[0], *reference_statistics(row[1])) for row in rows]
    assert_same_rows(result.select("doc_id", *COUNTS).collect(), expected)
    assert_colliding_columns_preserved(result)


def test_removes_lines_above_per_host_thresholds(spark, lookup_plan):
    def make_page(doc_id, host, *lines):
        return doc_id, "\n".join(lines), "en", host

    bodies = [generate_text(n, 12) for n in range(40)]
    footer_pages = [
        make_page(n, None, bodies[n], "---", f" Page {n}, NEXT!", "") for n in range(4)
    ]
    menu_page = make_page(4, None, "page 1 next", "few words", "page 22 next")
    small_host_pages = [
        make_page(n, "small", "page 1 next", bodies[n]) for n in (5, 6, 7, 7, 7)
    ]
    large_host_pages = [
        make_page(n, "large", bodies[n], "note" * (n < 14)) for n in range(10, 40)
    ]
    unchanged = small_host_pages + large_host_pages + EDGE_CASE_ROWS
    docs = with_colliding_columns(
        documents(spark, [*footer_pages, footer_pages[0], menu_page, *unchanged])
    )

    result = remove_boilerplate(docs, limits=BoilerplateThresholds(max_share=0.2))
    actual = result.select(
        "doc_id", "text", "n_lines_removed", "n_words_removed", "depleted"
    )
    expected = [(n, f"{bodies[n]}\n---\n", 1, 3, False) for n in (0, 0, 1, 2, 3)]
    expected += [
        (4, "few words", 2, 6, True),
        *((*row[:2], 0, 0, False) for row in unchanged),
    ]
    assert_same_rows(actual.collect(), expected)
    assert_colliding_columns_preserved(result)


def test_boilerplate_removal_matches_reference(spark, lookup_plan):
    rng = random.Random(5)
    line_pool = [generate_text(n, 1 + n % 9) for n in range(60)]
    pages = [
        (n, rng.choices(line_pool, k=n % 9), (None, "a", "a", "b")[n % 4])
        for n in range(150)
    ]
    doc_frequency = Counter(
        (host, line) for _, lines, host in pages for line in set(lines)
    )
    expected = []
    for doc_id, lines, host in pages:
        retained_lines = [line for line in lines if doc_frequency[host, line] <= 3]
        words_before, words_after = (
            len(" ".join(part).split()) for part in (lines, retained_lines)
        )
        depleted = words_after < words_before and words_after < max(
            10, 0.2 * words_before
        )
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines) - len(retained_lines),
                words_before - words_after,
                depleted,
            )
        )

    docs = documents(
        spark, [(n, "\n".join(lines), "en", host) for n, lines, host in pages]
    )
    assert_same_rows(
        remove_boilerplate(docs).drop("lang", "source").collect(), expected
    )


def test_removes_line_above_absolute_threshold_without_shuffling_text(spark):
    rows = [
        (n, f"{generate_text(n, 12)}\n{generate_text(99, 60 * (n < 5))}")
        for n in range(30)
    ]
    result = remove_boilerplate(
        documents(spark, rows), limits=BoilerplateThresholds(4, max_share=1)
    )
    assert collect_sorted(result.where("depleted").select("doc_id")) == [
        (n,) for n in range(5)
    ]
    assert "Exchange" not in explain_plan(result)


def test_job_keeps_documents_passing_both_rules(spark, tmp_path):
    texts = [
        generate_text(0, 20),
        generate_text(1, 19),
        f"{generate_text(2, 8)} {generate_text(3, 37)} {generate_text(2, 8)}",
        None,
    ]
    texts += [generate_text(4, 50)] * 4
    rows = [(n, text, "en", "a") for n, text in enumerate(texts)]
    write_file(tmp_path / "documents.parquet", rows, SCHEMA)
    actual = collect_sorted(
        jobs.quality_rules(spark, tmp_path).select("doc_id", "base_failed", "kept")
    )
    expected = [(False, True)] + [(True, False)] * 3 + [(False, False)] * 4
    assert [row[1:] for row in actual] == expected
