"""Test that large models stay distributed across the executors."""

import pytest

from sectorsift.models.cascade import NODE_SCHEMA, VOCABULARY_SCHEMA, Cascade
from sectorsift.operators import lookups
from sectorsift.session import settings
from sectorsift.sources.tables import empty_dataframe
from tests.support import as_tuples, assert_rows_equal


def new_model(spark) -> Cascade:
    targets = [
        (1, "", "0"),
        (1, "", "1"),
        (2, "1", "2"),
        (3, "12", "100"),
        (3, "12", "200"),
    ]
    nodes = [
        (*target, 0.1, [n % 2], [float(n)], 1, True) for n, target in enumerate(targets)
    ]
    return Cascade(
        spark.createDataFrame(nodes, NODE_SCHEMA),
        empty_dataframe(spark, VOCABULARY_SCHEMA),
    )


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql("""
        SELECT id AS row_no, '12' AS node, '100' AS target,
               struct(array(0, 1) AS indices, array(cos(id), sin(id)) AS values) AS features
        FROM range(0, 12, 1, 2)
    """)


@pytest.fixture
def staged(monkeypatch) -> list[list[str]]:
    """Record the columns of each input DataFrame materialised for a model lookup."""
    staged_columns = []
    original_materialise = lookups.materialise

    def spy_materialise(df):
        staged_columns.extend([df.columns] if "_argument" in df.columns else [])
        return original_materialise(df)

    monkeypatch.setattr(lookups, "materialise", spy_materialise)
    return staged_columns


def test_rows_are_staged_when_model_is_near_broadcast_limit(spark, rows, staged):
    expected = as_tuples(new_model(spark).predict(rows))
    with settings(spark, {lookups.BROADCAST_SETTING: "2000"}):
        model = new_model(spark)
        assert lookups.fits_broadcast(model.nodes)
        assert_rows_equal(model.predict(rows), expected)
    assert ["features" in columns for columns in staged] == [True, True, False]


def test_features_are_staged_once_for_node_scoring(spark, rows, staged):
    expected = as_tuples(new_model(spark).probabilities(rows, 3))
    with settings(spark, {lookups.BROADCAST_SETTING: "2000"}):
        assert_rows_equal(new_model(spark).probabilities(rows, 3), expected)
    assert staged == [["row_no", "node", "target", "_argument"]]
