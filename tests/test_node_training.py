"""Node training takes few passes at any scale and preserves completed models if interrupted."""

import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sectorsift.models.cascade import NODE_SCHEMA, VOCABULARY_SCHEMA, Cascade
from sectorsift.operators.labels import usable
from sectorsift.operators.tfidf import TfidfVectoriser, fit_vocabulary
from sectorsift.queries import fragments_sql, labels_sql, modelling
from sectorsift.sources.tables import load, load_repartitioned
from tests.exact_fit import fit_exact_level, load_features_and_codes
from tests.support import as_tuples, assert_rows_equal, run_sql


def _make_examples(documents: DataFrame, n_copies: int = 1) -> DataFrame:
    run_columns = {
        "run_id": F.lit("run"),
        "balanced": F.lit(True),
        "n_copies": F.lit(n_copies),
    }
    vectors = TfidfVectoriser(fit_vocabulary(documents)).transform(usable(documents))
    return vectors.withColumns(run_columns).checkpoint()


def _exact_minima(features: dict, codes: dict) -> dict[tuple[int, str], float]:
    examples = [(features[row_no], code) for row_no, code in codes.items()]
    return {
        (level, node): model.objective
        for level in (1, 2, 3)
        for node, model in fit_exact_level(examples, level, weighted=True).items()
        if len(model.targets) > 1
    }


def test_on_vocabulary_remaps_term_indices(spark):
    constant_node = (2, "4", "7", 0.0, [], [], 0, True)
    nodes = [(1, "", "4", 0.5, [0, 1, 2], [1.0, 2.0, 3.0], 7, True), constant_node]
    old_vocab = [("brood", 0, 1.0), ("kaas", 1, 1.0), ("melk", 2, 1.0)]
    new_vocab = [("melk", 0, 1.0), ("fiets", 1, 1.0), ("brood", 5, 1.0)]
    old_vocab, new_vocab = (
        spark.createDataFrame(terms, VOCABULARY_SCHEMA)
        for terms in (old_vocab, new_vocab)
    )
    remapped = Cascade(
        spark.createDataFrame(nodes, NODE_SCHEMA), old_vocab
    ).on_vocabulary(new_vocab)
    assert_rows_equal(
        remapped.nodes, [(1, "", "4", 0.5, [0, 5], [3.0, 1.0], 7, True), constant_node]
    )


def test_retrain_relabelled_converges_to_exact_minima(spark, sample_dir):
    features, _ = load_features_and_codes(sample_dir)
    usable_sql = fragments_sql.usable(f"({labels_sql.RELABELLED_CORPUS})")
    codes = as_tuples(run_sql(sample_dir, f"SELECT row_no, code FROM {usable_sql}"))
    report = modelling.retrain_relabelled(spark, sample_dir).collect()
    expected = pytest.approx(_exact_minima(features, dict(codes)), rel=1e-4)
    assert report and {row[:2]: row.objective for row in report} == expected
    assert all(row.converged for row in report)
