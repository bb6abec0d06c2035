"""Tests for near-duplicate detection against an all-pairs comparison. All texts are synthetic."""

import random

import pytest

from sectorsift.llm import queries
from sectorsift.llm.components import connected_components
from sectorsift.llm.near_duplicates import SearchConfig, find_near_duplicates
from sectorsift.llm.scratch import scratch
from sectorsift.llm.shingles import SimilarityConfig
from tests.llm.support import (
    HASH_COLLISION_PAIR,
    corpus,
    near_duplicates,
    edge_case_docs,
    random_text,
    load_sample_docs,
    table,
)
from tests.support import assert_rows_equal


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        new_word = f"e{rng.random()}"
        words[position : position + rng.randrange(2)] = [new_word] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate pairs, clusters with no original, chains and boilerplate, many near the similarity threshold."""
    rng = random.Random(5)
    boilerplate = random_text(0, 30)
    texts = [
        apply_random_edits(random_text(1, 120), rng.randrange(1, 7), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(random_text(2, 1500), rng.randrange(5, 60), rng)
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(random_text(10 + i // 3, 200), i % 7, rng) for i in range(90)
    ]
    texts += [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 9)
    ]
    texts += [f"{random_text(100 + i, i % 12)} {boilerplate}" for i in range(1, 60)]
    texts += [random_text(4, n_words) for n_words in (1, 1, 2, 4, 4, 5, 44, 54, 67)]
    texts += [
        *HASH_COLLISION_PAIR,
        "{} b c d e f g {} b c d e".format(*HASH_COLLISION_PAIR),
        "la " * 6,
        "la " * 9,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(max_list_size=2, tile_size=6)]
)
def test_groups_match_all_pairs_comparison(spark, search):
    docs = make_near_duplicate_docs() + edge_case_docs()
    assert_rows_equal(
        find_near_duplicates(corpus(spark, docs), search=search),
        near_duplicates(docs, 5),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []


def test_estimate_threshold_allows_for_sketch_error():
    coarse_threshold, fine_threshold = (
        SearchConfig(size).least_estimate(SimilarityConfig()) for size in (64, 512)
    )
    assert 0.4 < coarse_threshold < fine_threshold < 0.8
    with pytest.raises(ValueError, match="too small"):
        SearchConfig(sketch_size=8).least_estimate(SimilarityConfig())


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-5, 35), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    expected = [(node, -5) for node in range(-4, 35)] + [
        (n, 100) for n in (*range(101, 150), 200)
    ]
    with scratch(spark, "components") as store:
        assert_rows_equal(
            connected_components(table(spark, edges, "a long, b long"), store), expected
        )


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    expected = near_duplicates(load_sample_docs(sample_dir), 4)
    assert_rows_equal(queries.near_duplicate_groups(spark, sample_dir), expected)
