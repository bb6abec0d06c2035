"""Mining the phrases whose words go together more often than their parts would by chance.

Only frequent words can be in a frequent phrase. They are numbered, the texts are rewritten as these
numbers, and ``phrase_counts`` counts the n-grams of those exactly. A phrase is then scored at its
weakest joint, so that a strong pair does not lift every phrase that contains it.
"""

import functools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sectorsift.functions.arrow import slice_batches
from sectorsift.llm.arrays import byte_slices
from sectorsift.llm.batches import Columns, map_slices
from sectorsift.llm.language_id import UNDETERMINED
from sectorsift.llm.phrase_counts import ID_TYPE, CountingConfig, find_frequent_ngrams
from sectorsift.llm.scratch import Store, materialise_result, scratch
from sectorsift.llm.words import Words
from sectorsift.operators.lookups import SideTable, lookup_join
from sectorsift.operators.ranking import number_rows
from sectorsift.session import get_target_parallelism

_SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"
_WORD_CHARACTER = r"[^.,;:!?\x20\x09-\x0D]"
_SLICE_BYTES = 2**20
_TOP_K_MERGE_FAN_IN = 256


@dataclass(frozen=True)
class PhraseConfig:
    """Which phrases are worth scoring.

    Attributes:
        max_words: The most words of a phrase, which has two at least.
        min_count: How often it must occur in its language.
        absorbing_percent: It is left out if this share of its occurrences, or more, is matched by
            those of a longer phrase that contains it and occurs often enough.
    """

    max_words: int = 5
    min_count: int = 100
    absorbing_percent: int = 100

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(f"No phrases can be mined with {self}")


def mine_collocations(
    docs: DataFrame,
    phrases: PhraseConfig = PhraseConfig(),
    counting: CountingConfig = CountingConfig(),
) -> DataFrame:
    """Return every frequent ``phrase`` of each ``lang``, with its ``count`` and ``score``.

    A-Z count as a-z, and no phrase crosses a line break or any of ``.,;:!?``. Occurrences may
    overlap. Cut in two, a phrase has parts that occur ``left_count`` and ``right_count`` times
    among the language's ``total_words``. The score is 1000 × count × total_words over the product
    of the two, rounded down, at the cut where it is lowest, the first of equals. All is exact.

    A null language is ``und``. Null and blank texts add nothing, a very long one counts whole, and
    a repeated row counts each time. No other column is read, and no rows give no rows.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), "text")
    with scratch(docs.sparkSession, "phrases") as store:
        words = store(_count_words(texts))
        totals = store(words.groupBy("lang").agg(F.sum("count").alias("total_words")))
        vocabulary = store(
            _assign_word_ids(words.filter(F.col("count") >= phrases.min_count))
        )
        sequences = store(_encode_texts(texts, vocabulary))
        by_length = find_frequent_ngrams(
            sequences,
            vocabulary.count(),
            phrases.max_words,
            phrases.min_count,
            counting,
            store,
        )
        spelled = _decode_ngrams(
            functools.reduce(DataFrame.union, by_length), vocabulary
        )
        cuts = _split_phrases(store(spelled), vocabulary, store)
        scored = _select_weakest_splits(
            lookup_join(cuts, totals, ["lang"], row_id="phrase")
        )
        absorbed = _find_subsumed_phrases(cuts, phrases.absorbing_percent)
        return materialise_result(
            scored.join(absorbed, ["lang", "phrase"], "left_anti"), "collocations"
        )


def select_top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Keep the first collocations of each language, and add their ``rank`` from 1.

    They go by falling score, then falling count, then the bytes of the phrase. A large language is
    thinned out in heats, by many tasks, before one ranks what is left.
    """

    def leaders(rows: DataFrame, *groups: Column | str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        ranked = rows.withColumn("rank", F.row_number().over(order).cast("long"))
        return ranked.filter(F.col("rank") <= per_language)

    n_heats = get_target_parallelism(collocations.sparkSession)
    while n_heats > 1:
        collocations = leaders(
            collocations, "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_heats))
        )
        n_heats //= _TOP_K_MERGE_FAN_IN
    return leaders(collocations, "lang")


def _build_word_keys(texts: pa.Array, langs: pa.Array) -> tuple[Words, pa.BinaryArray]:
    """Return the words, and as the key of each its bytes, a space and its language."""
    words = Words(texts, _WORD_CHARACTER, lower=True)
    own_langs = langs.cast(pa.binary()).take(words.owners)
    return words, pc.binary_join_element_wise(words.strings, own_langs, b" ")


def _count_words(texts: DataFrame) -> DataFrame:
    def count_all(batch: pa.RecordBatch) -> Columns:
        _, keys = _build_word_keys(batch["text"], batch["lang"])
        return dict(zip(["key", "count"], keys.value_counts().flatten()))

    counts = map_slices(texts, count_all, "key binary, count long")
    parts = F.split(F.col("key").cast("string"), " ", 2)
    summed = counts.groupBy("key").agg(F.sum("count").alias("count"))
    return summed.select(parts[1].alias("lang"), parts[0].alias("phrase"), "count")


def _key(word: Column) -> Column:
    return F.concat_ws(" ", word, "lang").cast("binary")


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Add each word's ``key``, and a ``word_id`` that counts from 1 in the order of a hash."""
    band = F.pmod(
        F.xxhash64("key"), F.lit(4 * get_target_parallelism(words.sparkSession))
    )
    numbered = number_rows(
        words.withColumn("key", _key(F.col("phrase"))), "key", band=band
    )
    return numbered.select(*words.columns, "key", F.col("member_no").alias("word_id"))


def _encode_texts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Rewrite texts as ``ids``, with a 0 for each rare word and before each piece."""

    def encode(known: pa.Table, rows: pa.StructArray) -> pa.Array:
        # The vocabulary is hashed for each slice, so a large one is worth larger slices.
        slices = slice_batches([rows], max(_SLICE_BYTES, known.nbytes // 4))
        return pa.concat_arrays([encode_slice(known, some) for some in slices])

    def encode_slice(known: pa.Table, rows: pa.StructArray) -> pa.Array:
        words, keys = _build_word_keys(*rows.flatten())
        ids = (
            known["word_id"]
            .take(pc.index_in(keys, known["key"]))
            .fill_null(0)
            .cast(pa.uint32())
        )
        after_marks = words.starts.searchsorted(
            np.flatnonzero(words.bytes_in(_SEGMENT_DELIMITER))
        )
        openers = np.union1d(after_marks, words.offsets)
        data = np.insert(ids.to_numpy(), openers, 0).astype(ID_TYPE).tobytes()
        offsets = ID_TYPE.itemsize * (
            words.offsets + openers.searchsorted(words.offsets)
        )
        return byte_slices(data, offsets[:-1], offsets[1:]).cast(pa.binary())

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    needed = F.transform(
        F.regexp_extract_all(lowered, F.lit(f"{_WORD_CHARACTER}+"), 0), _key
    )
    known = SideTable(vocabulary.select("key", "word_id"), "key")
    rows = F.struct("text", "lang")
    return known.with_column(
        texts, "ids", encode, BinaryType(), rows, keys=needed
    ).select("ids")


def _decode_ngrams(grams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace ``word_ids`` by the ``lang`` and ``phrase`` that they stand for."""
    places = grams.select("*", F.posexplode("word_ids").alias("place", "word_id"))
    words = places.join(vocabulary.select("word_id", "lang", "phrase"), "word_id")
    in_order = F.sort_array(F.collect_list(F.struct("place", "phrase")))["phrase"]
    spelled = words.groupBy("word_ids", "lang", "count").agg(
        F.array_join(in_order, " ")
    )
    return spelled.toDF("word_ids", "lang", "count", "phrase").select(
        "lang", "phrase", "count"
    )


def _split_phrases(
    candidates: DataFrame, vocabulary: DataFrame, store: Store
) -> DataFrame:
    """Cut each phrase after every ``place``, and look up its parts, which are frequent too."""
    counts = candidates.union(vocabulary.select(candidates.columns))
    words = F.split("phrase", " ")
    place = F.col("place")
    cuts = candidates.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    sides = {
        "left": F.slice(words, 1, place),
        "right": F.slice(words, place + 1, F.size(words)),
    }
    for side, part in sides.items():
        cuts = cuts.withColumn(side, F.array_join(part, " "))
        cuts = cuts.join(counts.toDF("lang", side, f"{side}_count"), ["lang", side])
    return store(cuts)


def _select_weakest_splits(cuts: DataFrame) -> DataFrame:
    score = F.expr(
        "CAST(count AS DECIMAL(38)) * total_words * 1000 "
        "DIV (CAST(left_count AS DECIMAL(38)) * right_count)"
    )
    weakest = F.min(
        F.struct(score.alias("score"), "place", "left_count", "right_count")
    )
    facts = ["lang", "phrase", "count", "total_words"]
    return (
        cuts.groupBy(*facts)
        .agg(weakest.alias("cut"))
        .select(*facts, "cut.*")
        .drop("place")
    )


def _find_subsumed_phrases(cuts: DataFrame, percent: int) -> DataFrame:
    """Return the phrases that a longer one absorbs.

    Those that begin or end the longer one are all: a phrase is at least as frequent as any that
    contains it, so whatever is absorbed is also absorbed by a phrase of just one more word.
    """
    sides = (
        F.struct(F.col(side).alias("phrase"), F.col(f"{side}_count").alias("own_count"))
        for side in ("left", "right")
    )
    parts = cuts.select("lang", "count", F.inline(F.array(*sides)))
    is_absorbed = 100 * F.col("count") >= percent * F.col("own_count")
    return parts.filter(is_absorbed).select("lang", "phrase")
