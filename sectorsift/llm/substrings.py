"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so passages are sharded by
content. Winnowing selects an anchor n-gram for each word window, and the passage formed by the
windows around an anchor is routed to that anchor's shard. Identical windows have the same anchor,
so they are always co-located, and passages whose anchor occurs in no other document skip the
shuffle. Each shard indexes its passages and matches each against those from earlier documents.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from sectorsift.llm.arrays import (
    coverage_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from sectorsift.llm.batches import (
    Columns,
    map_groups,
    map_slices,
    with_computed_columns,
)
from sectorsift.llm.documents import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    join_results,
    temp_column_name,
)
from sectorsift.llm.fm_index import FMIndex
from sectorsift.llm.scratch import Store, materialise_result, scratch
from sectorsift.llm.words import Words

_SHARD_BYTES = 4 * 2**20


def find_repeats(
    docs: DataFrame, min_words: int = 13, max_group: int = 1024
) -> DataFrame:
    """Return the ``spans`` of at least ``min_words`` words that also occur in a smaller ``doc_id``.

    Spans are zero-based, end-exclusive word ranges and may overlap. The result has one row per text
    with duplicate spans, keyed by ``doc_id`` and ``variant``.

    Anchors with more than ``max_group`` passages are salted across several shards. This does not
    change the result, because each shard's earliest windows are then compared across shards.
    """
    texts_df = select_identity_and_text(docs).filter(F.col("doc_id").isNotNull())
    with scratch(docs.sparkSession, "passages") as store:
        passages_df = store(_extract_candidate_passages(texts_df, min_words, store))
        results_df = store(_find_duplicate_spans(passages_df, min_words, max_group))
        spans_df = results_df.filter("passage IS NULL").select(
            *IDENTITY_COLUMNS, "start", "end"
        )
        if not (unresolved_df := results_df.filter("passage IS NOT NULL")).isEmpty():
            spans_df = spans_df.union(
                _resolve_salted_windows(unresolved_df, min_words, max_group, store)
            )
        spans = F.collect_list(F.struct("start", "end")).alias("spans")
        return materialise_result(_group_by_text(spans_df).agg(spans), "repeats")


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 13, max_group: int = 1024
) -> DataFrame:
    """Add ``kept_text`` (the text without ``find_repeats`` spans), ``n_words`` and ``n_removed``.

    Passages are matched word for word against the original input, ignoring whitespace differences.
    Remaining words keep their spacing. Repeats within a document or among rows with the same id are
    retained. Rows with a null id are not compared. A null text has no words and stays null. Long
    texts are searched in full, and empty input produces empty output.
    """
    result_col = temp_column_name(docs)
    joined_df = join_results(docs, find_repeats(docs, min_words, max_group), "left")
    input_col = F.struct(
        F.col("text").alias("text"), F.col(result_col)["spans"].alias("spans")
    )
    schema = "kept_text string, n_words long, n_removed long"
    return with_computed_columns(joined_df, input_col, _remove_spans, schema).drop(
        result_col
    )


def _group_by_text(rows: DataFrame) -> GroupedData:
    """Group by text identity, shuffling first: rows are too scattered for map-side aggregation."""
    return rows.repartition(*IDENTITY_COLUMNS).groupBy(*IDENTITY_COLUMNS)


def _extract_candidate_passages(
    rows: DataFrame, min_words: int, store: Store
) -> DataFrame:
    """Extract each ``passage`` whose ``anchor`` occurs in another text, with its ``group_size``.

    Winnowing twice is cheaper than materialising all anchors, which are about the size of the texts.
    """

    def count_anchors(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        anchors, _, starts, _ = words.winnow(min_words)
        order = np.argsort(anchors)
        anchors = anchors[order]
        row_indices = words.owners[starts[order]]
        runs = run_offsets(anchors)
        first, last = (
            ufunc.reduceat(row_indices, runs[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        return {
            "anchor": anchors[runs[:-1]],
            "size": np.diff(runs),
            "holders": 1 + (first < last),
        }

    def locate_passages(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        anchors, _, starts, n_windows = words.winnow(min_words)
        row_indices = words.owners[starts]
        return {name: batch[name].take(row_indices) for name in IDENTITY_COLUMNS} | {
            "anchor": anchors,
            "start": starts - words.offsets[row_indices],
            "first_byte": words.starts[starts] - words.text_offsets[row_indices],
            "n_bytes": words.ends[starts + n_windows + min_words - 2]
            - words.starts[starts],
        }

    counts_df = map_slices(
        rows.select("text"), count_anchors, "anchor long, size int, holders int"
    )
    totals_df = (
        counts_df.groupBy("anchor")
        .sum("size", "holders")
        .toDF("anchor", "group_size", "holders")
    )
    shared_anchors_df = store(totals_df.filter("holders > 1").drop("holders"))

    schema = (
        "doc_id long, variant int, anchor long, start int, first_byte int, n_bytes int"
    )
    locations_df = map_slices(rows, locate_passages, schema).join(
        shared_anchors_df, "anchor"
    )
    location = F.struct("anchor", "group_size", "start", "first_byte", "n_bytes")
    candidates_df = store(
        _group_by_text(locations_df).agg(F.collect_list(location).alias("places"))
    )

    texts_df = rows.join(candidates_df, IDENTITY_COLUMNS).withColumn(
        "text", F.col("text").cast("binary")
    )
    passage = F.substr("text", F.col("first_byte") + 1, "n_bytes").alias("passage")
    exploded_df = texts_df.select("*", F.inline("places"))
    return exploded_df.select(
        *IDENTITY_COLUMNS, "anchor", "group_size", "start", passage
    )


def _resolve_salted_windows(
    unresolved_df: DataFrame, min_words: int, max_group: int, store: Store
) -> DataFrame:
    """Compare the earliest windows across salted shards and return the later duplicates.

    Windows are first deduplicated within each text, and each round uses fewer shards.
    """
    windows = unresolved_df.groupBy(*IDENTITY_COLUMNS, "passage", "group_size")
    windows = store(
        windows.agg(F.min("start").alias("start"), F.collect_set("start").alias("all"))
    )
    round_results, pending_df = [], windows
    while not pending_df.isEmpty():
        keyed_df = pending_df.withColumn("anchor", F.xxhash64("passage"))
        round_results.append(
            store(_find_duplicate_spans(keyed_df, min_words, max_group))
        )
        pending_df = round_results[-1].filter("passage IS NOT NULL")
    matches_df = reduce(DataFrame.union, round_results).filter("passage IS NULL")
    duplicates_df = windows.join(matches_df, [*IDENTITY_COLUMNS, "start"], "left_semi")
    starts_df = duplicates_df.select(*IDENTITY_COLUMNS, F.explode("all").alias("start"))
    return starts_df.withColumn("end", F.col("start") + min_words)


def _find_duplicate_spans(
    passages_df: DataFrame, min_words: int, max_group: int
) -> DataFrame:
    """Return duplicate spans (null ``passage``) and unresolved windows (text in ``passage``)."""

    def search_shard(batch: pa.RecordBatch) -> Columns:
        encoded = batch["passage"].dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        words = Words(encoded.dictionary)
        statistics, offsets = _compute_matching_statistics(
            words, passage_ids, batch["doc_id"].to_numpy(), min_words
        )
        n_windows = words.counts[passage_ids] - min_words + 1
        rows, positions = lengths_to_parent_indices(n_windows), concat_ranges(
            0, n_windows
        )
        lengths = statistics[offsets[rows] + positions]

        is_match = lengths >= min_words
        is_maximal = (positions == 0) | (lengths >= np.roll(lengths, 1))
        mask = np.where(is_match, is_maximal, batch["n_shards"].to_numpy()[rows] > 1)
        rows, positions, lengths, is_match = (
            rows[mask],
            positions[mask],
            lengths[mask],
            is_match[mask],
        )
        starts = batch["start"].to_numpy()[rows] + positions
        windows = words.sequences(
            words.offsets[passage_ids[rows]] + positions, min_words * ~is_match
        )
        return {name: batch[name].take(rows) for name in IDENTITY_COLUMNS} | {
            "start": starts,
            "end": starts + lengths,
            "passage": pc.if_else(is_match, None, pc.binary_join(windows, b" ")),
            "group_size": batch["n_shards"].take(rows),
        }

    n_shards = F.ceil(F.col("group_size") / max(max_group, 2))
    salt = F.pmod(F.xxhash64("doc_id", "group_size"), n_shards)
    shard = F.xxhash64("anchor", salt).alias("shard")
    sharded_df = passages_df.select(
        shard, n_shards.alias("n_shards"), *IDENTITY_COLUMNS, "start", "passage"
    )
    schema = (
        "doc_id long, variant int, start int, end int, passage binary, group_size long"
    )
    return map_groups(sharded_df, "shard", search_shard, schema, _SHARD_BYTES)


def _compute_matching_statistics(
    words: Words, passage_ids: np.ndarray, doc_ids: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Index a shard's distinct passages and match each row against earlier documents.

    Return the matching statistics and each row's offset into them.
    """
    symbols = words.strings.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(words.counts), doc_ids.max())
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    index = FMIndex(symbols, words.counts, min_doc_ids)

    # All but the earliest document containing a passage get the same result, so query it only once.
    query_keys = 2 * passage_ids + (doc_ids > min_doc_ids[passage_ids])
    _, query_rows, inverse = np.unique(
        query_keys, return_index=True, return_inverse=True
    )
    lengths = words.counts[passage_ids[query_rows]]
    query_symbols = symbols[
        concat_ranges(words.offsets[passage_ids[query_rows]], lengths)
    ]
    statistics = index.matching_statistics(
        query_symbols, lengths, doc_ids[query_rows], min_words
    )
    return statistics, lengths_to_offsets(lengths)[inverse]


def _remove_spans(rows: pa.StructArray) -> Columns:
    texts = rows.field("text")
    spans = rows.field("spans")
    words = Words(texts)
    offsets = words.offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        offsets + spans.flatten().field(name).to_numpy() for name in ("start", "end")
    )
    is_removed = coverage_mask(starts, ends, len(words))
    return {
        "kept_text": pc.if_else(texts.is_valid(), words.without(is_removed), None),
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.offsets),
    }
