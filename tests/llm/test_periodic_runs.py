"""Tests for periodic run detection against a brute-force search. All texts are synthetic."""

import itertools
import os

import numpy as np
import pytest

from sectorsift.llm import queries, tables
from sectorsift.llm.periodic_runs import RepetitionConfig, find_runs
from sectorsift.llm.suffix_trees import SuffixTrees
from tests.llm.support import (
    collapse_runs,
    corpus,
    edge_case_docs,
    find_periodic_runs,
    random_text,
    summarise_runs,
    load_sample_docs,
    split_words,
)
from tests.support import assert_rows_equal, executed_plan


def fibonacci_text(n_steps: int) -> str:
    previous, current = "a", "a b"
    for _ in range(n_steps):
        previous, current = current, f"{current} {previous}"
    return current


@pytest.mark.parametrize("n_symbols", [1, 2, 5])
def test_suffix_trees_compute_ranks_and_longest_common_prefixes(n_symbols):
    rng = np.random.default_rng(n_symbols)
    texts = [
        [*rng.integers(1, n_symbols + 1, n).tolist(), 0] for n in (0, 1, 150, 0, 9)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    trees = SuffixTrees(np.concatenate(texts), offsets)
    for text, offset in zip(texts, offsets):
        suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
        assert (
            np.argsort(trees.ranks[offset : offset + len(text)]).tolist()
            == suffix_array
        )
        pairs = list(itertools.permutations(range(len(text)), 2))
        expected = [
            len(os.path.commonprefix([text[left:], text[right:]]))
            for left, right in pairs
        ]
        left_starts, right_starts = offset + np.array(pairs, int).reshape(-1, 2).T
        assert trees.common_length(left_starts, right_starts).tolist() == expected


@pytest.mark.parametrize(("min_words", "min_periods"), [(6, 4), (2, 2)])
def test_runs_match_brute_force_search(spark, min_words, min_periods):
    texts = [
        " ".join(words)
        for n in range(11)
        for words in itertools.product("ab", repeat=n)
    ]
    texts += [random_text(seed, 300, vocabulary=2 + seed % 3) for seed in range(30)]
    texts += [fibonacci_text(12), ("x " * 7 + "y\n") * 5 + "x\tx", "é É " * 4, None]
    rows = find_runs(
        corpus(spark, enumerate(texts)), RepetitionConfig(min_words, min_periods)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = split_words(texts[row.doc_id])
        runs = find_periodic_runs(words, min_words, min_periods)
        collapsed_words = collapse_runs(words, runs)
        assert (row.runs, split_words(row.collapsed_text)) == (runs, collapsed_words)
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(collapsed_words),
        )


def test_collapsing_preserves_whitespace_in_remaining_text(spark):
    (row,) = find_runs(
        corpus(spark, [(1, " Go\n\n" + "on and " * 5 + "so  it ends.")])
    ).collect()
    assert (row.runs, row.collapsed_text) == (
        [(1, 10, 2)],
        " Go\n\non and so  it ends.",
    )


def test_collapses_very_long_runs(spark):
    repeated_text = random_text(0, 20_000)
    docs = [(1, "la " * 200_000), (2, f"intro {' '.join([repeated_text] * 5)} outro")]
    rows = find_runs(corpus(spark, docs)).orderBy("doc_id").collect()
    assert [row.runs for row in rows] == [[(0, 200_000, 1)], [(1, 100_000, 20_000)]]
    assert [row.collapsed_text for row in rows] == [
        "la ",
        f"intro {repeated_text} outro",
    ]


def test_edge_case_rows_pass_through_unchanged_without_shuffle(spark):
    result_df = find_runs(corpus(spark, edge_case_docs()))
    expected = [(doc_id, [], text, "extra") for doc_id, text in edge_case_docs()]
    assert_rows_equal(
        result_df.select("doc_id", "runs", "collapsed_text", "spans"), expected
    )
    assert "Exchange" not in executed_plan(result_df)
    assert queries.compute_run_digests(corpus(spark, [])).collect() == []


def test_config_requires_at_least_two_periods():
    with pytest.raises(ValueError, match="two periods"):
        RepetitionConfig(min_periods=1)


def test_digest_reports_first_run_when_lengths_tie(spark):
    docs = [(1, "a b " * 4 + "c " * 8), (2, None), (None, "")]
    expected = [summarise_runs(doc_id, split_words(text)) for doc_id, text in docs]
    assert expected[0][:6] == (1, 2, 0, 8, 2, 4000)
    assert_rows_equal(queries.compute_run_digests(corpus(spark, docs)), expected)


def test_sample_document_digests_match_reference(spark, sample_dir):
    expected = [
        summarise_runs(doc_id, split_words(text))
        for doc_id, text in load_sample_docs(sample_dir)
    ]
    assert_rows_equal(
        queries.compute_run_digests(tables.load(spark, sample_dir, "documents")),
        expected,
    )
