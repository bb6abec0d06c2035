"""Tests for training, persisting and applying the three-level cascade classifier."""

import pytest
from sectorsift.operators.tfidf import TfidfVectoriser, fit_vocabulary
from sectorsift.queries import modelling
from sectorsift.sources.tables import load
from tests.brute_force import Page, load_reference_dataset
from tests.exact_fit import (
    assert_near_optimal,
    fit_exact_level,
    get_node_and_target,
    load_features_and_codes,
)
from tests.support import assert_rows_equal, read_rows


@pytest.mark.parametrize(
    ("level", "query"),
    [
        (1, modelling.train_root),
        (2, modelling.train_children),
        (3, modelling.train_leaves),
    ],
)
def test_fitted_probabilities_match_exact_solution(spark, data_dir, level, query):
    features, codes = load_features_and_codes(data_dir)
    models = fit_exact_level(
        [(features[n], code) for n, code in codes.items()], level, weighted=True
    )
    rows = query(spark, data_dir).collect()
    assert sorted(row.row_no for row in rows) == sorted(codes)
    for row in rows:
        node, target = get_node_and_target(level, codes[row.row_no])
        assert (row.asDict().get("node", ""), row.target) == (node, target)
        if level == 3 and len(models[node].targets) == 1:
            assert row.probability is None
        else:
            expected = models[node].chances(features[row.row_no])[target]
            assert row.probability == pytest.approx(expected, rel=0.01)


@pytest.mark.slow_job
def test_code_unlabelled(spark, data_dir):
    features, codes = load_features_and_codes(data_dir)
    predictions = modelling.code_unlabelled(spark, data_dir).collect()
    assert sorted(row.row_no for row in predictions) == sorted(
        features.keys() - codes.keys()
    )
    examples = [(features[row_no], code) for row_no, code in codes.items()]
    assert_near_optimal(
        examples, [(features[r.row_no], r.predicted) for r in predictions], False
    )


def _stored_model_predictions(data_dir: str) -> list[tuple]:
    reference = load_reference_dataset(data_dir)
    return [
        (row["row_no"], reference.predict(row["text"]))
        for row in read_rows(data_dir, "corpus")
    ]


def test_cascade_predict(spark, data_dir):
    assert_rows_equal(
        modelling.cascade_predict(spark, data_dir), _stored_model_predictions(data_dir)
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_cascade_predict_with_model_too_large_to_broadcast(spark, awkward_dir):
    assert_rows_equal(
        modelling.cascade_predict(spark, awkward_dir),
        _stored_model_predictions(awkward_dir),
    )


@pytest.mark.slow_job
def test_classify_sites(spark, data_dir):
    reference = load_reference_dataset(data_dir)
    expected = []
    for entity_id, (line_no, html) in reference.company_pages().items():
        text = None if html is None else reference.scrub(Page(html).content)
        n_words = None if html is None else len(text.split())
        predicted = reference.predict(text) if (n_words or 0) >= 20 else None
        expected.append((entity_id, line_no, n_words, predicted))
    assert_rows_equal(modelling.classify_sites(spark, data_dir), expected)


@pytest.fixture(scope="module")
def trades(spark):
    """Return vectorised examples in which each code has a unique term, and their vocabulary."""
    docs_df = spark.sql("""
        SELECT id AS row_no, array('01110', '01120', '02100', '47110')[id % 4] AS code,
               'woord' || code || ' gedeeld' AS text, 'run' AS run_id, true AS balanced
        FROM range(24)
    """)
    vocabulary = fit_vocabulary(docs_df)
    return TfidfVectoriser(vocabulary).transform(docs_df).checkpoint(), vocabulary
