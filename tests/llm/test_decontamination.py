"""Tests for benchmark decontamination against a brute-force window search. All texts are synthetic."""

import pytest

from sectorsift.llm import queries, queries_sql
from sectorsift.llm.decontamination import drop_contaminated, measure_contamination
from tests.llm.support import (
    assert_matches_sql,
    contamination,
    corpus,
    edge_case_docs,
    random_text,
    load_sample_docs,
    sha256,
    table,
)
from tests.support import assert_rows_equal, read_rows

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("window", [13, 4])
def test_finds_every_shared_window(spark, window):
    items = [(n_words, random_text(n_words, n_words)) for n_words in range(1, 30)]
    items += [
        (100 + seed, random_text(seed, 6 + seed, vocabulary=2)) for seed in range(20)
    ]
    items += [
        (7, random_text(-1, 40)),
        (7, random_text(-1, 40)),
        (None, random_text(-3, 20)),
        (8, None),
        (9, "?!"),
    ]
    docs = [(seed, random_text(50 + seed, 400, vocabulary=2)) for seed in range(10)]
    for i in range(1, 30):
        quoted_item = random_text(i, i).upper().replace(" ", ", ")
        docs.append(
            (
                100 + i,
                f"{random_text(1000 + i, i % 4)} «{quoted_item}-{random_text(2000 + i, 20 * i)}",
            )
        )
        docs.append((200 + i, f"{random_text(29, i)}_{quoted_item}"))
    docs += edge_case_docs()
    result_df = measure_contamination(
        corpus(spark, docs), table(spark, items, ITEMS_SCHEMA), window
    )
    assert_rows_equal(result_df.drop("variant"), contamination(docs, items, window))


def test_drops_rows_with_at_least_five_percent_overlap(spark):
    item = random_text(0, 13)
    docs = [
        (1, f"{item} {random_text(1, 247)}"),
        (1, f"{item} {random_text(1, 248)}"),
        (None, item),
        (3, None),
    ]
    clean_df = drop_contaminated(
        corpus(spark, docs), table(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        clean_df.select("doc_id", "text", "variant"),
        [(*docs[i], "extra") for i in (1, 3)],
    )


def test_phrase_shared_by_all_items_does_not_cause_join_explosion(spark):
    n, phrase = 20_000, random_text(0, 12)
    items = [(i, f"item{i} {phrase} answer{i}") for i in range(n)]
    docs = [(i, f"page{i} {phrase} footer{i}") for i in range(n)] + [
        (n, f"{phrase} answer7")
    ]
    result_df = measure_contamination(
        corpus(spark, docs), table(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result_df.filter("n_hit > 0").drop("variant"), [(n, 13, 13, ["7"], True)]
    )


def test_item_list_of_shared_window_is_reused_across_documents(spark, tmp_path):
    n, instruction = 20_000, random_text(0, 20)
    items_df = table(
        spark, [(i, f"{instruction} question{i}") for i in range(n)], ITEMS_SCHEMA
    )
    docs_df = corpus(
        spark,
        [(i, f"page{i} {instruction}") for i in range(n)] + [(n, random_text(1, 20))],
    )
    assert_rows_equal(drop_contaminated(docs_df, items_df).select("doc_id"), [(n,)])

    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    contaminated_stats = 21, 20, n, sha256(",".join(sorted(map(str, range(n))))), True
    expected = [(i, *contaminated_stats) for i in range(n)] + [
        (n, 20, 0, 0, sha256(""), False)
    ]
    assert_rows_equal(queries.benchmark_overlap(spark, str(tmp_path)), expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    result_df = measure_contamination(
        corpus(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df.drop("variant"), [(1, 2, 0, [], False)])
    assert (
        measure_contamination(
            corpus(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_sql_and_brute_force_search(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries_sql.BENCHMARK_HITS)
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    reference_rows = contamination(load_sample_docs(sample_dir), items, 13)
    assert_rows_equal(
        result_df,
        [
            (*row[:3], len(row[3]), sha256(",".join(row[3])), row[4])
            for row in reference_rows
        ],
    )
