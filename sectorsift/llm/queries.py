"""Queries that run each operator on its full table, given a Spark session and a data directory.

Large outputs are reported as sizes and digests, so that runs are cheap to store and compare.
"""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.llm import (
    bpe,
    chat,
    collocations,
    decontamination,
    html_text,
    language_id,
    near_duplicates,
    periodic_runs,
    personal_data,
    quality,
    sharding,
    substrings,
    toxicity,
)
from sectorsift.llm.batches import Columns, map_partitions
from sectorsift.llm.scratch import materialise_result
from sectorsift.llm.shingles import SimilarityConfig
from sectorsift.llm.tables import load, load_repartitioned
from sectorsift.llm.vocabulary import load_standard_vocabulary

_N_SHARDS = 16
_PHRASES_PER_LANGUAGE = 2000
_DIGESTS_PER_BATCH = 4096
_IRREGULAR_WHITESPACE = r"\s(?:\s++|(?<! ))"


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _words_digest(text_col: str) -> Column:
    """Return the SHA-256 digest of a text column after normalising whitespace."""
    normalised = F.regexp_replace(
        F.coalesce(text_col, F.lit("")), _IRREGULAR_WHITESPACE, " "
    )
    return F.sha2(F.trim(normalised), 256)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line quality metrics and whether it passes the quality filter."""
    return quality.clean_lines(load_repartitioned(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% four-word shingle similarity, keeping the first per group."""
    docs = load_repartitioned(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text, preserving the rendered layout."""
    rendered_df = html_text.render_pages(load_repartitioned(spark, data_dir, "pages"))
    return rendered_df.select("page_id", "url", "title", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    labels = load(spark, data_dir, "labels").filter(~_is_held_out())
    model = toxicity.fit_toxicity(load(spark, data_dir, "documents"), labels)
    return toxicity.score_toxicity(
        load_repartitioned(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse ChatML output and hash each conversation's turns and the text in its loss spans.

    Hashing is sequential, so all parts of a conversation stream through a single task in order.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return map_partitions(sorted_df, _digest_conversations, schema)


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    conversations = itertools.groupby(parts, lambda part: part["conv_id"])
    digests = itertools.starmap(_digest_conversation, conversations)
    for rows in itertools.batched(digests, _DIGESTS_PER_BATCH):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        row["formatted_chars"] += len(part["text"])
        for role, text in chat.parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = chat.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            row["loss_chars"] += len(loss_text)
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and hash the remaining words."""
    deduped_df = substrings.remove_repeated_substrings(
        load_repartitioned(spark, data_dir, "documents")
    )
    text_digest = _words_digest("kept_text").alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", text_digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarise the matched items."""

    def summarise_items(items: Column) -> Column:
        digest = F.sha2(F.array_join(items, ","), 256).alias("items_sha256")
        return F.struct(F.size(items).cast("long").alias("n_items"), digest)

    docs = load_repartitioned(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    overlap_df = decontamination.measure_contamination(
        docs, benchmark, describe=summarise_items
    )
    return overlap_df.select("doc_id", "n_words", "n_hit", "items.*", "contaminated")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the standard vocabulary, and hash both results."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = itertools.pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds]
        )

    vocabulary = load_standard_vocabulary(spark)
    encoded_df = bpe.encode(
        load_repartitioned(spark, data_dir, "documents"), vocabulary
    )
    digests_df = bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return materialise_result(digests_df, "token-digests")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained without the held-out documents."""
    docs = load_repartitioned(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~_is_held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, and report its shard after resharding to 17."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = sharding.assign_shards(manifest, _N_SHARDS)
    return sharded_df.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", _N_SHARDS + 1)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_certain(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = load_repartitioned(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return personal_data.find_personal_data(
        docs, personal_data.fit_span_classifier(docs)
    ).select(
        "doc_id",
        *map(count_certain, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, ranked by association score.

    ``a`` is the phrase count, ``n`` the word total, and ``l``/``r`` the counts at its weakest split.
    """
    collocations_df = collocations.mine_collocations(
        load_repartitioned(spark, data_dir, "documents")
    )
    aliases = {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    ranked_df = collocations.select_top_collocations(
        collocations_df, _PHRASES_PER_LANGUAGE
    ).withColumnsRenamed(aliases)
    return ranked_df.select("lang", "rank", "phrase", *aliases.values(), "score")


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each text's longest periodic run, with digests of all runs and the collapsed text.

    Ties on length are broken by earliest start, then by shortest period.
    """
    runs = F.col("runs")
    longest = F.get(
        runs, F.array_position(runs["length"], F.array_max(runs["length"])) - 1
    )
    lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return periodic_runs.find_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * length DIV period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _words_digest("collapsed_text").alias("collapsed_sha256"),
    )
