"""Finding benchmark text in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides keep the gram with the least hash in every window of words. A window that they share
therefore gives them a fingerprint in common, so joining fingerprints misses nothing. Each hit is
then extended to whole windows, whose actual words are compared, so it reports nothing false either.

Items often share a phrase, such as an instruction. A hit is therefore extended once for each way in
which a window lies around its fingerprint. It then meets not the items that have the window, but
one name for that set of items, and each combination of sets is spelled out only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sectorsift.llm.arrays import (
    to_list_array,
    lengths_to_parent_indices,
    concat_ranges,
)
from sectorsift.llm.batches import Columns, map_slices, map_partitions
from sectorsift.llm.documents import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    join_results,
)
from sectorsift.llm.scratch import materialise_result, scratch
from sectorsift.llm.words import LOWER_ALPHANUMERIC, Words

_FINGERPRINT_SCHEMA = "fingerprint long, place long, n_before int, around array<string>"
_WINDOW_SCHEMA = (
    "item_id string, words string, length int, size int, fingerprint long, lead int"
)
_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 2**28


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    describe: Callable[[Column], Column] = lambda items: items,
) -> DataFrame:
    """Tell for each row how much of it occurs in the ``text`` of a benchmark's items.

    Words are runs of ASCII letters, in any case, digits and characters beyond ASCII. One is hit if
    it lies in ``window`` consecutive words of an item, or in the whole of a shorter item. Besides
    ``doc_id`` and ``variant``, the result has ``n_words``, ``n_hit``, the ids of the ``items`` as
    sorted strings, and ``contaminated``: whether any words, and ``min_percent`` of all, are hit.

    A null text has no words. Rows are judged one by one, whether ids are null or repeated. An item
    is listed once however often it is repeated, and one without an id hits but is not listed.
    Very long texts are searched whole, and no rows give no rows.

    Args:
        describe: Reduces each distinct list of ``items``, before it is repeated for its rows.
    """
    with scratch(docs.sparkSession, "fingerprints") as store:
        windows = store(_fingerprint_item_windows(benchmark, window))
        item_marks = store(windows.drop("item_id", "words").distinct())
        marked = store(
            _fingerprint_documents(select_identity_and_text(docs), item_marks, window)
        )
        # As a struct, the identity compares equal even if the id is null.
        marked = marked.withColumn("row", F.struct(*IDENTITY_COLUMNS))
        hits = marked.select("row", F.inline("marks")).join(item_marks, "fingerprint")
        item_sets = store(
            _collect_sets_with_digest(windows.groupBy("words"), "item_id", "item_set")
        )
        quotations = _extend_hits(hits).join(
            item_sets.select("words", "item_set"), "words"
        )
        quoters = store(
            _collect_sets_with_digest(
                quotations.groupBy("row"), "item_set", "mixture", _count_covered_words()
            )
        )
        described = _collect_matched_items(quoters, item_sets).withColumn(
            "items", describe(F.col("items"))
        )
        findings = quoters.drop("members").join(store(described), "mixture", "left")

        n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
        result = marked.join(findings, "row", "left").select(
            *IDENTITY_COLUMNS,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", describe(F.array().cast("array<string>"))).alias(
                "items"
            ),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
        return materialise_result(result, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return the rows that ``measure_contamination`` does not find contaminated."""
    # Without ids, there are no items to list.
    anonymous = benchmark.select(F.lit(None).alias("item_id"), "text")
    measured = measure_contamination(docs, anonymous, window, min_percent)
    # Stored by itself, the list has a known size, and texts need not move if that is small.
    unwanted = materialise_result(
        measured.filter("contaminated").select(*IDENTITY_COLUMNS).distinct(),
        "contaminated",
    )
    return join_results(docs, unwanted, "left_anti")


def _fingerprint_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Give each window of an item its ``fingerprint``, which ``lead`` of its words precede.

    A short item is one window. Its fingerprint is that of its first ``size`` words, a power of two,
    so that documents need to be winnowed at only a few sizes.
    """

    def winnow_all(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(batch["text"], LOWER_ALPHANUMERIC, lower=True)
            lengths = np.minimum(words.counts, window)
            sizes = np.where(lengths == window, window, 2 ** np.frexp(lengths)[1] // 2)
            for size in set(sizes.tolist()) - {0}:
                fingerprints, places, firsts, n_windows = words.winnow(size)
                starts = concat_ranges(firsts, n_windows)
                marks = lengths_to_parent_indices(n_windows)
                items = words.owners[starts]
                own = (sizes[items] == size) & (
                    starts + lengths[items] <= words.offsets[items + 1]
                )
                starts = starts[own]
                marks = marks[own]
                items = items[own]
                yield {
                    "item_id": batch["item_id"].take(items),
                    "words": pc.binary_join(
                        words.sequences(starts, lengths[items]), b" "
                    ),
                    "length": lengths[items],
                    "size": sizes[items],
                    "fingerprint": fingerprints[marks],
                    "lead": places[marks] - starts,
                }

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return map_partitions(items, winnow_all, _WINDOW_SCHEMA).distinct()


def _fingerprint_documents(
    rows: DataFrame, item_marks: DataFrame, window: int
) -> DataFrame:
    """Winnow the documents, keeping the ``marks`` that an item may have too.

    A mark carries the words of any window ``around`` it, so that texts need not be joined.
    """
    marks_by_size = dict(item_marks.groupBy("size").count().collect())
    may_be_known = _build_fingerprint_filter(item_marks, sum(marks_by_size.values()))

    def mark_all(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], LOWER_ALPHANUMERIC, lower=True)
        chosen = np.hstack(
            [words.winnow(size)[:2] for size in marks_by_size or [window]]
        )
        chosen = chosen[:, may_be_known(chosen[0])]
        fingerprints, places = chosen[:, np.argsort(chosen[1])]
        text_starts, text_ends = (
            words.offsets[words.owners[places] + at] for at in (0, 1)
        )
        firsts = np.maximum(places - window + 1, text_starts)
        marks = {
            "fingerprint": fingerprints,
            "place": places - text_starts,
            "n_before": places - firsts,
            "around": words.sequences(
                firsts, np.minimum(places + window, text_ends) - firsts
            ),
        }
        offsets = np.searchsorted(places, words.offsets)
        return {name: batch[name] for name in IDENTITY_COLUMNS} | {
            "n_words": words.counts,
            "marks": to_list_array(pa.record_batch(marks).to_struct_array(), offsets),
        }

    schema = f"doc_id long, variant int, n_words long, marks array<struct<{_FINGERPRINT_SCHEMA}>>"
    return map_slices(rows, mark_all, schema)


def _build_fingerprint_filter(
    item_marks: DataFrame, n_marks: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a test, of 32 MiB at most, that all fingerprints of items pass and few others."""
    n_bits = min(_FILTER_BITS_PER_FINGERPRINT << n_marks.bit_length(), _MAX_FILTER_BITS)
    bits = item_marks.select(
        F.pmod("fingerprint", F.lit(n_bits)).cast("int").alias("bit")
    )
    cells = bits.groupBy(F.shiftright("bit", 6)).agg(
        F.expr("bit_or(shiftleft(1L, bit % 64))")
    )
    numbers, values = (column.to_numpy() for column in cells.toArrow().columns)
    table = np.zeros(n_bits // 64, np.int64)
    table[numbers] = values
    shared = item_marks.sparkSession.sparkContext.broadcast(table)

    def passes(fingerprints: np.ndarray) -> np.ndarray:
        bit = fingerprints & (n_bits - 1)
        return (shared.value[bit >> 6] >> (bit & 63) & 1).astype(bool)

    return passes


def _extend_hits(hits: DataFrame) -> DataFrame:
    """Grow each hit both ways, to the ``words`` that an item's window would have to be."""
    start = F.col("place") - F.col("lead")
    length = F.col("length")
    words = F.when(
        start >= 0, F.slice("around", F.col("n_before") - F.col("lead") + 1, length)
    )
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    return hits.select(
        "row", span.alias("span"), F.array_join(words, " ").alias("words")
    )


def _count_covered_words() -> Column:
    """Aggregate quoted windows to the number of words that they cover."""
    covered = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered))).alias("n_hit")


def _collect_sets_with_digest(
    groups: GroupedData, member: str, name: str, *others: Column
) -> DataFrame:
    """Collect each group's distinct ``members``, and add a digest that equal sets share."""
    sets = groups.agg(F.sort_array(F.collect_set(member)).alias("members"), *others)
    return sets.withColumn(name, F.sha2(F.to_json("members"), 256))


def _collect_matched_items(quoters: DataFrame, item_sets: DataFrame) -> DataFrame:
    """List the ``items`` of each distinct ``mixture`` of sets."""
    mixtures = quoters.dropDuplicates(["mixture"]).select(
        "mixture", F.explode("members")
    )
    sets = item_sets.select("item_set", "members").dropDuplicates(["item_set"])
    parts = mixtures.toDF("mixture", "item_set").join(sets, "item_set")
    items = parts.select("mixture", F.explode("members").alias("item_id")).groupBy(
        "mixture"
    )
    return items.agg(F.sort_array(F.collect_set("item_id")).alias("items"))
