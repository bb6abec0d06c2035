"""Term lists for text cleaning, and the label mapping for flat models."""

from collections import defaultdict
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sectorsift.functions import text
from sectorsift.operators.lookups import SideTable
from sectorsift.sources.dutch_terms import COOKIE_TERMS, COPYRIGHT_TERMS, SCRIPT_TERMS

# Maximum number of terms to inline as literals in the query plan.
_MAX_CONSTANTS = 100_000


@dataclass(frozen=True)
class TermLists:
    """Stop words and boilerplate terms from cookie banners, copyright notices and scripts."""

    stop: tuple[str, ...] = ()
    cookie: tuple[str, ...] = ()
    copyright: tuple[str, ...] = ()
    script: tuple[str, ...] = ()

    @classmethod
    def dutch(cls) -> "TermLists":
        """Return Spark's Dutch stop words and the built-in boilerplate terms."""
        stopwords = StopWordsRemover.loadDefaultStopWords("dutch")
        return cls(
            *map(tuple, [stopwords, COOKIE_TERMS, COPYRIGHT_TERMS, SCRIPT_TERMS])
        )

    def remove_boilerplate(self, df: DataFrame, with_script: bool = True) -> DataFrame:
        """Remove cookie, copyright and optionally script terms from ``text``, in that order."""
        terms = self.cookie + self.copyright + (self.script if with_script else ())
        return df.withColumn("text", text.remove_terms(F.col("text"), terms))

    def remove_stopwords(self, df: DataFrame) -> DataFrame:
        """Remove stop words from ``text`` and join the remaining tokens with spaces."""
        return df.withColumn("text", text.remove_stopwords(F.col("text"), self.stop))


class TermTable:
    """Lookup-table equivalent of ``TermLists``, for lists too large to inline in a query plan."""

    def __init__(self, entries: DataFrame):
        is_stopword = F.col("list_name") == "stop"
        self._stop = SideTable(
            entries.filter(is_stopword).select("term").distinct(), "term"
        )
        boilerplate_df = entries.filter(~is_stopword).withColumn(
            "first", F.substring_index("term", " ", 1)
        )
        self._boilerplate = SideTable(boilerplate_df, "first")

    def remove_boilerplate(self, df: DataFrame, with_script: bool = True) -> DataFrame:
        """See ``TermLists.remove_boilerplate``."""
        remove_terms = partial(_remove_terms, with_script=with_script)
        words = F.split("text", " ")
        return self._boilerplate.with_column(
            df, "text", remove_terms, StringType(), words
        )

    def remove_stopwords(self, df: DataFrame) -> DataFrame:
        """See ``TermLists.remove_stopwords``."""
        tokens = F.transform(
            text.tokens(F.col("text")),
            lambda token: F.struct(token.alias("token"), F.lower(token).alias("lower")),
        )
        return self._stop.with_column(
            df, "text", _remove_stopwords, StringType(), tokens, keys=tokens["lower"]
        )


def read_terms(table: DataFrame) -> TermLists | TermTable:
    """Read the text cleaning term lists from a table of ``list_name``, ``pos`` and ``term``."""
    list_names = [field.name for field in fields(TermLists)]
    terms_df = table.filter(F.col("list_name").isin(list_names))
    entries = terms_df.orderBy("list_name", "pos").take(_MAX_CONSTANTS + 1)
    if len(entries) > _MAX_CONSTANTS:
        return TermTable(terms_df)
    return TermLists(
        *(tuple(e.term for e in entries if e.list_name == name) for name in list_names)
    )


def get_label_mapping(table: DataFrame) -> DataFrame:
    """Return the ``label`` list as a lookup table from ``code`` to ``label_id``."""
    labels_df = table.filter(F.col("list_name") == "label")
    return labels_df.select(F.col("term").alias("code"), F.col("pos").alias("label_id"))


def _remove_stopwords(stop: pa.Table, texts: pa.ListArray) -> pa.Array:
    tokens, lowercase_tokens = texts.flatten().flatten()
    keep_mask = pc.invert(pc.is_in(lowercase_tokens, stop["term"]))
    parent_indices = pc.list_parent_indices(texts).filter(keep_mask).to_numpy()
    offsets = pa.array(
        parent_indices.searchsorted(np.arange(len(texts) + 1)), pa.int32()
    )
    filtered_tokens = pa.ListArray.from_arrays(
        offsets, tokens.filter(keep_mask), mask=texts.is_null()
    )
    return pc.binary_join(filtered_tokens, " ")


def _remove_terms(
    entries: pa.Table, texts: pa.ListArray, with_script: bool
) -> pa.Array:
    terms_by_first_word = defaultdict(list)
    for entry in entries.filter(
        pc.is_in(entries["first"], texts.flatten())
    ).to_pylist():
        if with_script or entry["list_name"] != "script":
            terms_by_first_word[entry["first"]].append(
                (entry["list_name"], entry["pos"], entry["term"])
            )

    def clean_text(words: list[str]) -> str:
        result = " ".join(words)
        for *_, term in sorted(
            e for word in set(words) for e in terms_by_first_word.get(word, ())
        ):
            result = result.replace(f" {term} ", " ")
        return result

    return pa.array(
        [words and clean_text(words) for words in texts.to_pylist()], pa.string()
    )
