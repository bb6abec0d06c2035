"""Tests for training the flat classifier on blocks of rows."""

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector

from sectorsift.models.flat import FlatClassifier, Network
from sectorsift.models.perceptron import mean_loss, scaled_blocks
from sectorsift.operators.labels import build_label_dictionary


@pytest.fixture(scope="module")
def rows(spark):
    return spark.sql("""
        SELECT id AS row_no, string(id % 5) AS code, array(id % 5 + sin(id), cos(id), 1) embedding
        FROM range(0, 601, 1, 2)
    """)


@pytest.fixture(scope="module")
def labelled(rows):
    return rows.withColumns(
        {"label_id": rows.row_no % 5, "_vector": array_to_vector("embedding")}
    )


@pytest.fixture(scope="module")
def model(rows):
    return FlatClassifier.fit(
        rows, build_label_dictionary(rows), Network(4, 1, 12), seed=1
    )


def test_block_training_matches_mllib_row_by_row_training(labelled, model):
    column_params = {"featuresCol": "_scaled", "labelCol": "label_id"}
    expected = MultilayerPerceptronClassifier(
        layers=[3, 4, 5], maxIter=12, seed=1, blockSize=1, **column_params
    ).fit(model.scaler.transform(labelled))
    assert scaled_blocks(labelled, model.scaler).count() == 4
    assert model.losses == pytest.approx(expected.summary().objectiveHistory)
    assert model.network.weights.toArray() == pytest.approx(expected.weights.toArray())


def test_blocks_are_reused_across_epochs(rows, monkeypatch):
    block_dfs = []

    def spy_scaled_blocks(*args):
        block_dfs.append(scaled_blocks(*args))
        return block_dfs[-1]

    monkeypatch.setattr("sectorsift.models.flat.scaled_blocks", spy_scaled_blocks)
    FlatClassifier.fit(rows, build_label_dictionary(rows), Network(4, 2, 1), seed=1)
    assert len(block_dfs) == 1


def test_mean_loss_weights_rows_equally_across_uneven_blocks(labelled, model):
    uneven_df = labelled.filter("row_no < 3").union(labelled.filter("row_no >= 3"))
    weights = model.network.weights.toArray()
    loss, _ = mean_loss(scaled_blocks(uneven_df, model.scaler), [3, 4, 5], weights)
    assert loss == pytest.approx(
        model.with_loss(labelled).agg({"loss": "avg"}).first()[0]
    )


def test_encoded_label_size_is_independent_of_class_count(labelled, model):
    blocks = scaled_blocks(
        labelled.withColumn("label_id", labelled.row_no), model.scaler
    )
    n_bytes = blocks.selectExpr(
        "sum(octet_length(labels) + octet_length(inputs))"
    ).first()[0]
    assert n_bytes == 601 * (4 + 3 * 8)


def test_mean_loss_limits_arrow_batch_size(spark, monkeypatch):
    blocks = spark.sql("""
        SELECT unhex(repeat('00', 4)) AS labels, unhex(repeat('00', 8 * 50000)) AS inputs
        FROM range(0, 20, 1, 1)
    """)
    df_class = type(blocks)
    map_in_arrow = type(blocks).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def checked_func(batches):
            batch_list = list(batches)
            assert max(batch.nbytes for batch in batch_list) < 3 * 2**20
            return func(batch_list)

        return map_in_arrow(df, checked_func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", checked_map_in_arrow)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    loss, _ = mean_loss(blocks, [50000, 1, 2], np.zeros(50001 + 4))
    assert loss == pytest.approx(np.log(2))
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
