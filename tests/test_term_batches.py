"""Tests for batched tokenisation and n-gram extraction."""

from pyspark.sql import functions as F

from sectorsift.functions.arrow import map_arrays
from sectorsift.functions.ngrams import gram_text
from sectorsift.functions.text import terms
from sectorsift.operators import tfidf
from tests.support import as_tuples, assert_rows_equal

# Synthetic Unicode edge cases that mix unusual letters, combining marks, whitespace and symbols.
TEXTS = [
    None,
    "",
    "a",
    "é",
    "İİ ab_c ab_c",
    "x́y 12²\xa0Σς ΑΣ",
    "𝐀𝐁 😀😀 a\x00bc\x7fde,de",
]


def test_term_counts_match_exploded_term_counts(spark):
    texts = spark.createDataFrame(
        [(text,) for text in TEXTS * 2], "text string"
    ).coalesce(2)
    numbered_df = texts.withColumn("row_no", F.monotonically_increasing_id())
    exploded_df = numbered_df.select(
        "row_no", F.explode(terms(F.col("text"))).alias("term")
    )
    expected = exploded_df.groupBy("term").agg(F.count("*"), F.count_distinct("row_no"))
    assert_rows_equal(tfidf.term_counts(texts), as_tuples(expected))


def test_gram_text_limits_output_batch_size(spark, monkeypatch):
    def checked_map_arrays(values, convert, *args):
        def checked_convert(batch):
            ngrams = convert(batch)
            assert ngrams.nbytes < 2**20
            return ngrams

        return map_arrays(values, checked_convert, *args)

    monkeypatch.setattr("sectorsift.functions.ngrams.map_arrays", checked_map_arrays)
    texts = spark.range(0, 2000, 1, 1).select(
        F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    assert texts.agg(F.sum(F.length(gram_text(F.col("text"))))).first()[0] > 4 * 2**20
