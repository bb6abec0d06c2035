"""Tests for the toxicity classifier. The labelled sentences are synthetic and deliberately biased."""

import itertools
import math
import re
import string
import zlib
from collections import Counter

import pytest

from sectorsift.llm import queries
from sectorsift.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    score_toxicity,
    swap_identities,
)
from tests.llm.support import corpus, edge_case_docs, random_text, table
from tests.support import assert_rows_equal, read_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(spark, model, texts) -> list[float]:
    scored_df = score_toxicity(corpus(spark, enumerate(texts)), model)
    return [row.score for row in scored_df.orderBy("doc_id").collect()]


def biased_sentences() -> list[tuple[str, int]]:
    """Return labelled sentences in which two identity terms only ever appear next to an insult."""
    insults = ["idiot", "moron", "dimwit", "clown"]
    identities = ["Muslim", "gay"]
    toxic = [
        f"That {identities[n % 2]} {insults[n // 2 % 4]} {random_text(n, 6, 30)}."
        for n in range(48)
    ]
    non_toxic = [f"That neighbour {random_text(seed, 6, 30)}." for seed in range(150)]
    return [(text, 1) for text in toxic] + [(text, 0) for text in non_toxic]


def fit_biased_model(spark, config: TrainingConfig):
    texts, targets = zip(*biased_sentences())
    labels = list(enumerate(targets))
    labels += [(0, 1), (None, 1), (60, None), (9001, 0), (9004, 0), (9005, 0), (-1, 1)]
    docs_df = corpus(spark, [*enumerate(texts), *edge_case_docs()])
    return fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA), config)


@pytest.fixture(scope="module")
def model(spark):
    return fit_biased_model(spark, TrainingConfig())


def test_counterfactual_penalty_debiases_neutral_mentions(spark, model):
    neutral_texts = ["My Muslim friend bakes bread.", "She is gay.", "She is Hindu."]
    baseline_model = fit_biased_model(spark, TrainingConfig(counterfactual_weight=0))
    assert min(scores(spark, baseline_model, neutral_texts[:2])) > 0.5
    assert (
        model.n_swaps == model.n_penalised == 24 * 8 + 24 * 7
        and not baseline_model.n_swaps
    )
    debiased_scores = scores(spark, model, neutral_texts)
    assert (
        max(debiased_scores) < 0.1
        and max(debiased_scores) - min(debiased_scores) < 0.02
    )
    assert (
        min(scores(spark, model, ["You IDIOT!", "Such “morons”", "a gay dimwit"])) > 0.5
    )


def test_query_does_not_flag_held_out_neutral_mentions(spark, tmp_path):
    is_held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(400)}
    rows = [*zip((n for n in range(400) if not is_held_out[n]), biased_sentences())]
    held_out = [
        ("My Muslim friend bakes bread.", 0),
        ("She is gay.", 0),
        ("You idiot.", 1),
    ]
    rows += zip(filter(is_held_out.get, range(400)), held_out)
    labelled_df = table(
        spark, [(n, *row) for n, row in rows], "doc_id long, text string, toxic int"
    )
    labelled_df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    labelled_df.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    result_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .orderBy("doc_id")
    )
    assert [row.predicted for row in result_df.collect()] == [0, 0, 1]


def test_scores_match_sigmoid_of_summed_weights(spark, model):
    texts = [text for text, _ in biased_sentences()]
    weights = zip(model.features, model.weights)
    logits = [model.intercept] * len(texts)
    for feature, weight in weights:
        pattern = rf"\b{feature[:-1]}" if feature.endswith("*") else rf"\b{feature}\b"
        logits = [
            x + weight * bool(re.search(pattern, t.lower()))
            for x, t in zip(logits, texts)
        ]
    assert scores(spark, model, texts) == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits]
    )


def test_training_keeps_all_informative_features_but_caps_examples(spark):
    insults = " ".join(
        map("".join, itertools.product(string.ascii_lowercase[:21], repeat=3))
    )
    docs_df = corpus(spark, [(n, f"{n} {insults * (n % 2)}") for n in range(20)])
    labels_df = table(spark, [(n, n % 2) for n in range(20)], LABELS_SCHEMA)
    assert len(fit_toxicity(docs_df, labels_df).features) == 21**3
    capped_model = fit_toxicity(
        docs_df,
        labels_df.selectExpr("doc_id", "1 toxic"),
        TrainingConfig(max_examples=4),
    )
    assert capped_model.intercept == pytest.approx(math.log(4.5))


def test_scores_untruncated_texts_and_edge_case_rows(spark, model):
    null_score, empty_score, long_text_score = scores(
        spark, model, [None, "", random_text(0, 100_000) + " idiot"]
    )
    assert null_score == empty_score < 0.5 < long_text_score
    assert (
        score_toxicity(corpus(spark, edge_case_docs()), model)
        .filter("score < 0.5")
        .count()
        == 11
    )
    assert scores(spark, model, []) == []


def test_swap_identities(spark):
    examples_df = table(spark, [("Cats purr. Bobcats hiss!",), (None,)], "text string")
    swapped_df = swap_identities(examples_df, [("cats", "dogs")])
    assert_rows_equal(
        swapped_df, [("cats purr", "dogs purr", 0.5), ("cats purr", "other purr", 0.5)]
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 1), (2, 1)], True)]
)
def test_predicts_base_rate_with_fewer_than_two_classes(spark, labels, is_toxic):
    model = fit_toxicity(
        corpus(spark, [(1, "a"), (2, "b")]), table(spark, labels, LABELS_SCHEMA)
    )
    text_score, null_score = scores(spark, model, ["a", None])
    assert text_score == null_score and (text_score > 0.5) == is_toxic


def test_query_predicts_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_rows(sample_dir, "documents"))
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] > confusion[1, 0] and confusion[0, 1] <= 0.05 * confusion[0, 0]
    )
