"""Tests for linking families of similar texts against an all-pairs comparison. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from sectorsift.llm import crowds
from sectorsift.llm.components import connected_components
from sectorsift.llm.families import build_family_tiles, link_families
from sectorsift.llm.near_duplicates import SearchConfig, find_near_duplicates
from sectorsift.llm.scratch import scratch
from sectorsift.llm.shingles import SimilarityConfig, link_within_tiles, sketch
from tests.llm.support import (
    HASH_COLLISION_PAIR,
    corpus,
    near_duplicates,
    edge_case_docs,
    random_text,
)
from tests.support import assert_rows_equal


def make_templated_pages(
    seed: int, n_pages: int, n_slots: int, n_values: int, ragged: bool = False
):
    """Generate pages from a template with a slot every ten words. If `ragged`, value lengths vary."""
    rng = random.Random(seed)
    words = random_text(seed, 10 * n_slots).split()
    pages = []
    for _ in range(n_pages):
        for slot in range(n_slots):
            value = rng.randrange(n_values)
            length = 1 + value * ragged
            words[10 * slot + 5] = " ".join(
                f"s{slot}v{value}w{i}" for i in range(length)
            )
        pages.append(" ".join(words))
    return pages


def make_family_df(
    spark, texts: list[str], similarity: SimilarityConfig, is_stray: str = "true"
):
    docs_df = corpus(spark, list(enumerate(texts))).select("doc_id", "text")
    shingle_counts_df = sketch(docs_df, similarity, 1).select("doc_id", "n_shingles")
    family_columns = {
        "family": F.expr("0L"),
        "set_no": F.col("doc_id"),
        "is_stray": F.expr(is_stray),
    }
    return docs_df.join(shingle_counts_df, "doc_id").withColumns(family_columns)


@pytest.mark.parametrize("shingle_words, ragged", [(4, False), (5, True)])
def test_splitting_candidate_lists_preserves_all_links(spark, shingle_words, ragged):
    texts = (
        make_templated_pages(1, 400, 10, 3, ragged)
        + make_templated_pages(2, 60, 5, 2)
        + [*HASH_COLLISION_PAIR, "la " * 9]
    )
    texts += [f"{random_text(3, 40)} own{i}" for i in range(30)]
    similarity = SimilarityConfig(shingle_words)
    reference_rows = near_duplicates(list(enumerate(texts)), shingle_words)
    expected = [
        (doc_id, root) for doc_id, _, root, is_root in reference_rows if not is_root
    ]
    assert 100 < len(expected) < 450
    with scratch(spark, "families") as store:
        edges_df = link_families(
            make_family_df(spark, texts, similarity), similarity, 4, store
        )
        assert_rows_equal(connected_components(edges_df, store), expected)


def test_links_stray_sets_to_non_stray_sets(spark):
    pages = make_templated_pages(4, 150, 10, 8)
    texts = pages + [f"{page} more" for page in pages]
    with scratch(spark, "families") as store:
        family_df = make_family_df(
            spark, texts, SimilarityConfig(), is_stray="doc_id < 150"
        )
        edges_df = link_families(family_df, SimilarityConfig(), 4, store)
        assert_rows_equal(
            connected_components(edges_df, store), [(150 + i, i) for i in range(150)]
        )


def test_disjoint_texts_and_empty_input_produce_no_links(spark):
    with scratch(spark, "families") as store:
        for texts in (["one", "another"], []):
            family_df = make_family_df(spark, texts, SimilarityConfig())
            assert link_families(family_df, SimilarityConfig(), 4, store).isEmpty()


def test_tile_rows_grow_subquadratically_with_family_size(spark):
    def count_tile_rows(n_pages: int) -> int:
        with scratch(spark, "families") as store:
            family_df = make_family_df(
                spark, make_templated_pages(5, n_pages, 10, 6), SimilarityConfig()
            )
            tile_sizes_df = (
                build_family_tiles(family_df, SimilarityConfig(), 16, store)
                .groupBy("tile")
                .count()
            )
            total_rows, max_tile_size = tile_sizes_df.agg(
                F.sum("count"), F.max("count")
            ).first()
        assert max_tile_size < 4 * 16
        return total_rows

    assert count_tile_rows(8000) < 8 * count_tile_rows(2000)


def test_groups_templated_pages_with_bounded_text_replication(spark, monkeypatch):
    replicated_row_counts = []

    def spy_link_within_tiles(members, similarity):
        replicated_row_counts.append(members.count())
        return link_within_tiles(members, similarity)

    monkeypatch.setattr(crowds, "link_within_tiles", spy_link_within_tiles)
    texts = make_templated_pages(6, 600, 12, 3) + make_templated_pages(
        7, 200, 10, 2, ragged=True
    )
    docs = list(enumerate(texts, 10_000)) + edge_case_docs()
    result_df = find_near_duplicates(
        corpus(spark, docs), search=SearchConfig(tile_size=8)
    )
    assert_rows_equal(result_df, near_duplicates(docs, 5))
    assert sum(replicated_row_counts) < 6 * len(texts)
