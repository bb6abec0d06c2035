"""Tests for the FM-index and substring deduplication. All texts are synthetic."""

import numpy as np
import pytest

from sectorsift.llm import queries, queries_sql
from sectorsift.llm.fm_index import FMIndex
from sectorsift.llm.substrings import remove_repeated_substrings
from sectorsift.llm.wavelet_tree import WaveletTree
from tests.llm.support import (
    assert_matches_sql,
    corpus,
    edge_case_docs,
    random_text,
    load_sample_docs,
    sha256,
    remove_duplicate_windows,
    split_words,
)
from tests.support import assert_rows_equal, simulate_executor_loss


def dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    symbols = dense_ranks(rng.zipf(1.3, 5000))
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 500)
    positions = np.append(rng.integers(0, 5001, 498), [0, 5000])
    expected = [
        (symbols[:position] == symbol).sum()
        for symbol, position in zip(query_symbols, positions)
    ]
    assert tree.rank(query_symbols, positions[None]).tolist() == [expected]
    probs = np.bincount(symbols) / len(symbols)
    assert (
        tree.n_bits / len(symbols)
        < 2 - (probs * np.log2(probs)).sum()
        < np.log2(len(probs))
    )


@pytest.mark.parametrize("alphabet", [1, 2, 5, 50])
def test_matching_statistics(alphabet):
    rng = np.random.default_rng(alphabet)
    lengths = rng.integers(0, 40, 30)
    doc_ids = rng.integers(-5, 10, 30)
    symbols = dense_ranks(rng.integers(0, alphabet, lengths.sum()))
    texts = [
        bytes(part.tolist()) for part in np.split(symbols, np.cumsum(lengths)[:-1])
    ]
    expected = []
    for text, doc_id in zip(texts, doc_ids):
        earlier_text = b"\xff".join(
            other for other, other_id in zip(texts, doc_ids) if other_id < doc_id
        )
        for start in range(len(text)):
            expected.append(
                sum(
                    text[start : end + 1] in earlier_text
                    for end in range(start, len(text))
                )
            )
    index = FMIndex(symbols, lengths, doc_ids)
    assert index.matching_statistics(symbols, lengths, doc_ids).tolist() == expected


@pytest.mark.parametrize(
    ("min_words", "max_group"), [(13, 1024), (13, 3), (4, 20), (1, 5)]
)
def test_substring_dedup_matches_brute_force(spark, min_words, max_group):
    passage = random_text(0, 60).split()
    docs = [(seed, random_text(seed, 150, vocabulary=2)) for seed in range(20)]
    for i in range(20, 70):
        excerpt = " ".join(passage[i % 17 : i])
        docs.append((i, f"{random_text(i, i % 9)}\n{excerpt}\t{random_text(-i, 3)}"))
    docs += [(70, "la " * 500), (73, "la " * 500), (71, "la " * 13), (72, "la " * 12)]
    docs += edge_case_docs()
    result_df = remove_repeated_substrings(corpus(spark, docs), min_words, max_group)
    simulate_executor_loss(spark)

    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.kept_text))
        for r in result_df.collect()
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(kept_words),
            kept_words,
        )
        for (doc_id, text), kept_words in zip(
            docs, remove_duplicate_windows(docs, min_words)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_whitespace_and_extra_columns(spark):
    docs = [
        (1, "a b c"),
        (2, " x\n\na  b\tc y\n"),
        (3, "z a b c"),
        (4, None),
        (5, "a b c"),
    ]
    result_df = remove_repeated_substrings(corpus(spark, docs), 3).select(
        "doc_id", "kept_text", "spans"
    )
    expected_texts = ["a b c", " x\n\ny\n", "z ", None, ""]
    assert_rows_equal(
        result_df,
        [(doc_id, text, "extra") for doc_id, text in enumerate(expected_texts, 1)],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql_and_brute_force(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.UNREPEATED_WORDS)
    docs, expected = load_sample_docs(sample_dir), []
    for (doc_id, text), kept_words in zip(docs, remove_duplicate_windows(docs, 13)):
        n_words = len(split_words(text))
        expected.append(
            (doc_id, n_words, n_words - len(kept_words), sha256(" ".join(kept_words)))
        )
    assert_rows_equal(result_df, expected)
