"""Tests that Python workers use bounded memory and release it when idle."""

import tracemalloc

import pyarrow as pa

from sectorsift.functions import arrow
from sectorsift.functions.markup import tag_text
from sectorsift.operators import language
from tests.support import apply_column_function


def test_worker_releases_memory_after_task(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(arrow, "release_memory", lambda: release_count.add(1))
    assert apply_column_function(spark, tag_text, ["<p>brood</p>"]) == ["brood"]
    assert release_count.value > 0


def test_language_scoring_peak_memory_does_not_scale_with_input_size():
    ngram_counts = pa.table(
        {"lang": ["nl", "en"], "gram": ["oo", "th"], "count": [5, 5]}
    )

    def measure_peak_memory(n_texts: int) -> int:
        texts = pa.array(["brood " * 170] * n_texts)
        tracemalloc.start()
        try:
            predictions = language._predict_languages(
                ngram_counts, texts, {"en": 7, "nl": 7}
            )
            assert predictions.to_pylist() == ["nl"] * n_texts
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(4000) < 1.5 * measure_peak_memory(1000)
