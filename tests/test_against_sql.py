"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from sectorsift.operators import lookups
from sectorsift.queries import (
    cleaning,
    cleaning_sql,
    duplicates,
    duplicates_sql,
    evaluation,
    evaluation_sql,
    harvesting,
    harvesting_sql,
    labels,
    labels_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)
from sectorsift.sources import term_lists
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    harvesting.url_list_scan: harvesting_sql.URL_LIST,
    harvesting.assign_batches: harvesting_sql.BATCHED_LINES,
    harvesting.page_snapshot: harvesting_sql.CURRENT_PAGES,
    harvesting.homepage_lookup: harvesting_sql.HOME_PAGES,
    harvesting.merge_by_entity: harvesting_sql.MERGED_PAGES,
    cleaning.normalise_text: cleaning_sql.NORMALISED_TEXTS,
    cleaning.remove_boilerplate_terms: cleaning_sql.TEXTS_WITHOUT_BOILERPLATE,
    cleaning.remove_noise: cleaning_sql.TEXTS_WITHOUT_NOISE,
    cleaning.remove_stopwords: cleaning_sql.TEXTS_WITHOUT_STOPWORDS,
    cleaning.stem_corpus: cleaning_sql.STEMMED_TEXTS,
    cleaning.stem_from_table: cleaning_sql.TEXTS_STEMMED_BY_TABLE,
    cleaning.lemmatize_corpus: cleaning_sql.LEMMATISED_TEXTS,
    cleaning.char_ngrams: cleaning_sql.NGRAM_FINGERPRINTS,
    cleaning.word_tokens: cleaning_sql.TOKENS,
    cleaning.min_words_filter: cleaning_sql.LONG_LABELLED_ROWS,
    cleaning.removal_counts: cleaning_sql.REMOVALS_BY_BATCH,
    cleaning.clean_corpus_ngrams: cleaning_sql.NGRAM_CORPUS,
    cleaning.corpus_variants: cleaning_sql.VARIANT_FINGERPRINTS,
    storage.shard_rewrite: storage_sql.LIVE_AND_BACKUP,
    storage.remove_entities: storage_sql.UNLISTED_ROWS,
    storage.results_upsert: storage_sql.ACCUMULATED_RESULTS,
    duplicates.duplicate_groups: duplicates_sql.GROUP_MEMBERS,
    duplicates.duplicate_review_list: duplicates_sql.LARGE_GROUPS,
    duplicates.dedup_drop_all: duplicates_sql.UNSHARED_ROWS,
    duplicates.dedup_heuristic: duplicates_sql.OWNERSHIP_RESULTS,
    duplicates.blocklist_by_example: duplicates_sql.UNBLOCKED_ROWS,
    duplicates.dedup_policy_comparison: duplicates_sql.POLICY_COMPARISON,
    labels.attach_labels: labels_sql.LABELLED_PAGES,
    labels.relabel_corpus: labels_sql.RELABELLED_CORPUS,
    labels.validate_codes: labels_sql.CODE_VALIDATION_RESULTS,
    labels.class_distribution: labels_sql.CLASS_DISTRIBUTION,
    labels.median_class_size: labels_sql.CLASS_SIZES,
    labels.label_encode: labels_sql.LABEL_NUMBERS,
    labels.hierarchy_targets: labels_sql.WEIGHTED_TARGETS,
    labels.node_census: labels_sql.NODE_SIZES,
    evaluation.argmax_label: evaluation_sql.DECODED_SCORES,
    evaluation.confusion_matrix: evaluation_sql.ROOT_CONFUSION,
    evaluation.prefix_metrics: evaluation_sql.PREFIX_SCORES,
    evaluation.segment_metrics: evaluation_sql.SEGMENT_SCORES,
    evaluation.kendall_tau: evaluation_sql.RANK_AGREEMENT,
    evaluation.score_metrics: evaluation_sql.FLAT_RUN_SCORES,
    evaluation.metrics_report: evaluation_sql.METRICS_BY_DEPTH,
    evaluation.class_report: evaluation_sql.SCORES_BY_CODE,
    evaluation.run_ranking: evaluation_sql.RANKED_RUNS,
    streams.stream_snapshot_upsert: harvesting_sql.LATEST_FETCHES,
    streams.stream_fetch_coverage: streams_sql.HOURLY_COVERAGE,
    streams.stream_clean_text: streams_sql.CONTENT_WORDS,
    streams.stream_dedup_drop_all: duplicates_sql.UNSHARED_ROWS,
}

SLOW_QUERIES = [
    cleaning.char_ngrams,
    cleaning.clean_corpus_ngrams,
    cleaning.corpus_variants,
    cleaning.removal_counts,
    duplicates.dedup_policy_comparison,
    evaluation.metrics_report,
    storage.remove_entities,
    storage.shard_rewrite,
    streams.stream_snapshot_upsert,
    streams.stream_fetch_coverage,
    streams.stream_clean_text,
    streams.stream_dedup_drop_all,
]

LOOKUP_QUERIES = [
    harvesting.homepage_lookup,
    cleaning.lemmatize_corpus,
    cleaning.stem_from_table,
    duplicates.dedup_heuristic,
    duplicates.blocklist_by_example,
    labels.label_encode,
    labels.hierarchy_targets,
    evaluation.argmax_label,
]


@pytest.mark.parametrize(
    "query", [query for query in SQL_BY_QUERY if query not in SLOW_QUERIES]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.slow_job
@pytest.mark.filterwarnings("ignore:Rows with a null code")
@pytest.mark.parametrize("query", SLOW_QUERIES)
def test_slow_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_query_matches_reference_sql_without_broadcast_joins(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query", [harvesting.homepage_lookup, harvesting.merge_by_entity]
)
def test_query_matches_reference_sql_with_hot_keys(
    spark, awkward_dir, query, monkeypatch
):
    monkeypatch.setattr(lookups, "_HOT_ROWS", 1)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "query", [cleaning.remove_boilerplate_terms, cleaning.remove_stopwords]
)
def test_query_matches_reference_sql_with_lists_too_long_to_inline(
    spark, data_dir, query, monkeypatch
):
    monkeypatch.setattr(term_lists, "_MAX_CONSTANTS", 1)
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
