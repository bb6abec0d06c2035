"""Tests for the flat classifier's per-row loss, which is computed in blocks."""

import math

import pytest
from pyspark.ml.functions import vector_to_array

from sectorsift.models.flat import FlatClassifier, Network
from sectorsift.operators.labels import build_label_dictionary
from tests.support import assert_rows_equal, executed_plan


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql("""
        SELECT id AS row_no, string(id % 5) AS code, array(id % 5 + sin(id), cos(id), 1) embedding
        FROM range(0, 601, 1, 2)
    """)


def test_losses_match_mllib_scores_without_higher_order_functions(rows):
    model = FlatClassifier.fit(
        rows, build_label_dictionary(rows), Network(4, 1, 2), seed=1
    )
    labelled_df = rows.selectExpr("*", "if(row_no = 7, null, int(code)) AS label_id")
    scored_df = model._scored(labelled_df).select(
        "row_no", "label_id", vector_to_array("_scores")
    )
    expected = [
        (
            row_no,
            (
                None
                if label is None
                else math.log(sum(map(math.exp, scores))) - scores[label]
            ),
        )
        for row_no, label, scores in scored_df.collect()
    ]
    losses = model.with_loss(labelled_df).select("row_no", "loss")
    assert_rows_equal(losses, expected)
    assert "lambdafunction" not in executed_plan(losses)
