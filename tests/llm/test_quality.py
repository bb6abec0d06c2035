"""Tests for line-level quality filtering. All texts are synthetic."""

import re
from collections import Counter
from itertools import starmap

import pytest

from sectorsift.llm import queries
from sectorsift.llm.quality import QualityRules, clean_lines
from tests.llm.support import (
    HASH_COLLISION_PAIR,
    corpus,
    edge_case_docs,
    random_text,
    load_sample_docs,
    windows,
    split_words,
)
from tests.support import assert_rows_equal, executed_plan, read_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
BODY = random_text(1, 80) + "."


def base_measures(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows(words, 5)
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def cleaned(doc_id, text):
    """Apply the default rules line by line and return ``(doc_id, clean_text, kept)``."""
    seen, kept_lines, lost_chars = set(), [], 0
    for line in (text or "").split("\n"):
        words = split_words(line)
        n_chars, n_symbols = sum(map(len, words)), len(re.findall(r"[#*$%&|<>!]", line))
        tail = re.split(r"""[.!?…]["'”’»)\]]*(?:\s|$)""", line, flags=re.ASCII)[-1]
        n_separators = len(re.findall(r"\s[|>»›·•](?:\s|$)", line, re.ASCII))
        has_boilerplate = any(
            phrase in line.lower() for phrase in QualityRules.boilerplate
        )
        failures = [
            n_symbols > max(n_chars / 10, 3)
            or 2 * len(tail.encode()) > len(line.encode()),
            n_separators and len(words) - n_separators <= 3 * (n_separators + 1),
            line in seen or (has_boilerplate and len(words) <= 30),
        ]
        seen.add(line)
        if words and any(failures):
            lost_chars += n_chars
        else:
            kept_lines.append(line)
    _, _, word_chars, *_, failed = base_measures(doc_id, text)
    return (
        doc_id,
        text and "\n".join(kept_lines),
        not failed and lost_chars <= 0.4 * word_chars,
    )


def test_clean_lines_matches_reference_implementation(spark, sample_dir):
    docs = load_sample_docs(sample_dir) + edge_case_docs()
    result_df = clean_lines(corpus(spark, docs)).select("doc_id", "clean_text", "kept")
    assert_rows_equal(result_df, starmap(cleaned, docs))


def test_base_metrics_on_edge_case_rows(spark):
    docs = edge_case_docs() + [
        (1, "a b\nc d e a b c\nd e"),
        (2, "a b c d e"),
        (3, "x\n \nx\n \nx\r"),
    ]
    docs += [(30, "{} b c d e f g {} b c d e".format(*HASH_COLLISION_PAIR))]
    docs += [
        (seed, random_text(seed, 60, vocabulary=3).replace("w2 ", "<é>\n"))
        for seed in range(4, 30)
    ]
    assert_rows_equal(
        clean_lines(corpus(spark, docs)).select(BASE_COLUMNS),
        starmap(base_measures, docs),
    )


def test_each_rule_removes_failing_lines(spark):
    failure_counts_by_line = {
        "a heading without an end": (1, 0, 0),
        "BUY!! NOW!! $$$ ###.": (1, 0, 0),
        "Home | About us | Contact.": (0, 1, 0),
        "This site USES COOKIES.": (0, 0, 1),
        BODY: (0, 0, 1),
    }
    docs_df = corpus(
        spark,
        enumerate(f"{BODY}\n{line}\n\nThe end." for line in failure_counts_by_line),
    )
    result_df = clean_lines(docs_df).select(
        "doc_id",
        "clean_text",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
    )
    expected = enumerate(failure_counts_by_line.values())
    assert_rows_equal(
        result_df,
        [(doc_id, f"{BODY}\n\nThe end.", *counts) for doc_id, counts in expected],
    )


@pytest.mark.parametrize("rules", [QualityRules(), QualityRules(boilerplate=())])
def test_prose_is_unchanged(spark, rules):
    lines = [
        'She said "no!"',
        "这是一个句子。",
        "One sentence ends here. and",
        f"Privacy policy {BODY}",
    ]
    (row,) = clean_lines(corpus(spark, [(1, "\r\n".join(lines))]), rules).collect()
    assert row.clean_text == row.text and row.lost_chars == 0 and row.kept


def test_rejects_document_when_too_much_text_is_removed(spark):
    docs = [(1, f"{BODY}\n{random_text(2, 20)}"), (2, f"{BODY}\n{random_text(2, 70)}")]
    result_df = clean_lines(corpus(spark, docs)).select("doc_id", "base_failed", "kept")
    assert_rows_equal(result_df, [(1, False, True), (2, False, False)])


def test_handles_blank_texts_and_empty_input(spark):
    docs = [(1, None), (2, ""), (3, " \n ")]
    result_df = clean_lines(corpus(spark, docs)).select(
        "doc_id", "clean_text", "kept", "variant"
    )
    assert_rows_equal(result_df, [(*doc, False, "extra") for doc in docs])
    assert clean_lines(corpus(spark, [])).collect() == []


def test_filtering_evaluates_udf_once_without_shuffle(spark):
    plan = executed_plan(clean_lines(corpus(spark, [(1, BODY)])).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    result_df = queries.line_quality(spark, sample_dir)
    assert_rows_equal(
        result_df.select(BASE_COLUMNS),
        starmap(base_measures, load_sample_docs(sample_dir)),
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    base_passed_rows = result_df.filter("NOT base_failed").collect()
    confusion = Counter((labels.get(row.doc_id), row.kept) for row in base_passed_rows)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
