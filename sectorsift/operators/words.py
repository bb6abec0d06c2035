"""DataFrame operators for word-count filtering, tokenising, lemmatising and stemming ``text``."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from sectorsift.functions.text import lower_tokens, stem_token, tokens, word_count
from sectorsift.operators.lookups import SideTable

MIN_WORDS = 20


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace column ``name`` so that downstream filters do not re-evaluate ``expr``.

    Predicate pushdown inlines a projected expression into the filter, which would clean every
    text twice. The optimiser cannot push the filter below a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def keep_long_texts(df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keep rows with at least ``min_words`` words and add the word count as ``n_words``."""
    no_pushdown_df = with_column_no_pushdown(df, "text", F.col("text"))
    counted_df = with_column_no_pushdown(
        no_pushdown_df, "n_words", word_count(F.col("text"))
    )
    return counted_df.filter(F.col("n_words") >= min_words)


def explode_tokens(df: DataFrame) -> DataFrame:
    """Return one row per token, with ``row_no``, zero-based ``pos`` and ``token``."""
    return df.select(
        "row_no", F.posexplode(tokens(F.col("text"))).alias("pos", "token")
    )


class Lemmatiser:
    """Replaces tokens with their lemmas using a lexicon of ``form`` and ``lemma``.

    Forms are matched exactly. If a form has several lemmas, the one that sorts first is used.
    """

    def __init__(self, lexicon: DataFrame):
        self._lemmas = SideTable(
            lexicon.groupBy("form").agg(F.min("lemma").alias("lemma")), "form"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with space-separated lemmas, leaving unknown tokens unchanged."""
        forms = tokens(F.col("text"))
        return self._lemmas.with_column(
            df, "text", _lemmatise_texts, StringType(), forms
        )


def _lemmatise_texts(lexicon: pa.Table, texts: pa.ListArray) -> pa.Array:
    forms = texts.flatten()
    lemmas = lexicon["lemma"].combine_chunks().take(pc.index_in(forms, lexicon["form"]))
    offsets = pc.subtract(texts.offsets, texts.offsets[0])
    lemma_lists = pa.ListArray.from_arrays(offsets, pc.coalesce(lemmas, forms))
    return pc.if_else(texts.is_valid(), pc.binary_join(lemma_lists, " "), None)


class Stemmer:
    """Stems tokens using a table of ``form`` and ``lemma``, falling back to built-in suffix rules.

    The table is lowercased. If a form has several stems, the one that sorts first is used.
    """

    def __init__(self, table: DataFrame):
        by_form = table.groupBy(F.lower("form").alias("form"))
        self._stems = SideTable(
            by_form.agg(F.min(F.lower("lemma")).alias("stem")), "form"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with space-separated stems and count lookup matches in ``n_listed``."""
        tokenised_df = df.withColumn("text", lower_tokens(F.col("text")))
        with_stems_df = self._stems.with_column(
            tokenised_df,
            "_listed",
            _look_up_stems,
            ArrayType(StringType()),
            F.col("text"),
        )
        stems = F.zip_with(
            "text", "_listed", lambda form, stem: F.coalesce(stem, stem_token(form))
        )
        n_matched = F.coalesce(F.array_size(F.array_compact("_listed")), F.lit(0))
        stemmed_df = with_stems_df.withColumns(
            {"text": F.array_join(stems, " "), "n_listed": n_matched}
        )
        return stemmed_df.drop("_listed")


def _look_up_stems(table: pa.Table, texts: pa.ListArray) -> pa.Array:
    stems = (
        table["stem"].combine_chunks().take(pc.index_in(texts.flatten(), table["form"]))
    )
    offsets = pc.subtract(texts.offsets, texts.offsets[0])
    return pa.ListArray.from_arrays(offsets, stems, mask=texts.is_null())
