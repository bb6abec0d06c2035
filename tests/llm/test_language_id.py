"""Tests for language identification, using synthetic languages of a few syllables each."""

import itertools
import random

import numpy as np
import pytest

from sectorsift.llm import queries
from sectorsift.llm.language_id import fit_language_model, identify_languages, viterbi
from tests.llm.support import corpus, edge_case_docs, table
from tests.support import read_rows

SAMPLES_SCHEMA = "lang string, text string"
SYLLABLES = {"aa": "ka lo mi ne", "bb": "sch ung ber ne", "cc": "да ро жи на"}


def generate_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def identify(spark, model, texts, **options):
    predictions_df = identify_languages(
        corpus(spark, enumerate(texts)), model, **options
    )
    return predictions_df.orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (lang, generate_text(lang, 50, seed))
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    samples += [
        (None, generate_text("aa", 9)),
        ("aa", None),
        ("aa", ""),
        ("dd", None),
        samples[0],
    ]
    return fit_language_model(table(spark, samples, SAMPLES_SCHEMA))


@pytest.mark.parametrize("penalty", [0.0, 1.0, 3.0])
def test_viterbi_matches_brute_force_search(penalty):
    offsets = np.cumsum([0, 5, 0, 1, 7, 3, 7, 0])
    scores = np.random.default_rng(1).normal(0, 2, (offsets[-1], 3))
    labels = viterbi(scores, offsets, penalty)
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        n_switches = (np.diff(paths) != 0).sum(1)
        path_scores = scores[np.arange(start, end), paths].sum(1) - penalty * n_switches
        assert labels[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_segments_mixed_language_text_into_spans(spark, model):
    segments = [
        ("aa", generate_text("aa", 30)),
        ("bb", generate_text("bb", 8).upper()),
        ("cc", generate_text("cc", 1)),
    ]
    text = f"😀 {segments[0][1]}, «{segments[1][1]}{segments[2][1]}»!"
    (row,) = identify(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    assert row.lang_pred == "aa" and 0.6 < row.score < 0.8


def test_switch_penalty_prevents_split_at_loanword(spark, model):
    texts = [f"{generate_text('aa', 10)} ber {generate_text('aa', 10)}"]
    assert len(identify(spark, model, texts)[0].spans) == 1
    assert len(identify(spark, model, texts, switch_penalty=1.0)[0].spans) == 3


def test_unknown_words_are_classified_by_script(spark, model):
    cyrillic, unseen_script = identify(spark, model, ["фьють", "λόγος"])
    assert (cyrillic.lang_pred, cyrillic.score) == ("cc", 1.0)
    assert unseen_script.lang_pred in SYLLABLES and unseen_script.score < 0.6


def test_model_resolution_is_independent_of_language_count(spark, model):
    samples = [
        (f"l{n:03}", " ".join([chr(0x4E00 + n // 2) * 3] * 20)) for n in range(200)
    ]
    large_model = fit_language_model(table(spark, samples, SAMPLES_SCHEMA))
    assert (
        len(large_model.gram_offsets) == len(model.gram_offsets)
        and len(large_model.gram_scores) < 5000
    )
    # Languages come in pairs with identical training text, so every prediction is a tie.
    rows = identify(spark, large_model, [text for _, text in samples])
    assert [row.lang_pred for row in rows] == [f"l{n - n % 2:03}" for n in range(200)]


def test_handles_edge_case_rows(spark, model):
    *wordless_rows, long_row = identify(
        spark, model, [None, "", "12 ... 😀 \u0301", generate_text("bb", 50_000)]
    )
    assert [(row.lang_pred, row.score, row.spans) for row in wordless_rows] == [
        ("und", 0.0, [])
    ] * 3
    assert long_row.lang_pred == "bb" and long_row.spans[-1].end == len(long_row.text)
    assert (
        len(
            identify_languages(
                corpus(spark, edge_case_docs()).coalesce(1), model
            ).collect()
        )
        == 11
    )
    assert identify(spark, model, []) == []


def test_predicts_undetermined_without_training_samples(spark):
    assert (
        identify(spark, fit_language_model(table(spark, [], SAMPLES_SCHEMA)), ["kalo"])[
            0
        ].lang_pred
        == "und"
    )


def test_query_predicts_held_out_documents(spark, sample_dir):
    true_labels = {
        r["doc_id"]: r["text"] and r["lang"] for r in read_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        r.lang_pred == true_labels[r.doc_id]
        for r in rows
        if r.held_out and true_labels[r.doc_id]
    ]
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct)
