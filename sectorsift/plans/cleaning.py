"""Cleaning pipeline that turns harvested HTML or raw text into a training corpus."""

import logging
import warnings
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.functions import text
from sectorsift.functions.markup import CONTENT_TAGS, tag_text
from sectorsift.functions.ngrams import MAX_NGRAM_LENGTH, MIN_NGRAM_LENGTH, gram_text
from sectorsift.operators import duplicates
from sectorsift.operators.duplicates import DedupPolicy
from sectorsift.operators.labels import attach_codes, labelled
from sectorsift.operators.lookups import STORED_SALT_COLUMN
from sectorsift.operators.words import MIN_WORDS, keep_long_texts
from sectorsift.sources import filesystem, shards, versions
from sectorsift.sources.ledger import json_round_trip
from sectorsift.sources.resources import Resources
from sectorsift.sources.tables import LARGE_TEXT_OPTIONS, empty_dataframe
from sectorsift.workspace import materialise

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningSteps:
    """Settings for the cleaning steps. Enabled steps always run in the order listed here.

    Attributes:
        extract_html: Extract the text from the html column.
        tags: The HTML elements to extract text from.
        deduplicate: Remove companies that share a page, using exactly one of the next three policies.
        dedup_heuristic: Use heuristics to decide which company keeps a shared page.
        dedup_drop_all: Drop every copy of a shared page.
        dedup_blocklist: Remove only pages from blocklisted sites.
        attach_codes: Look up each row's code in the register.
        lowercase: Lowercase the text.
        remove_digits: Remove digits.
        remove_punctuation: Remove punctuation.
        remove_cookie_terms: Remove cookie banner and copyright notice terms.
        remove_script_terms: Also remove leftover script terms when removing cookie terms.
        remove_noise: Remove single-letter tokens and extra whitespace.
        drop_unlabelled: Drop rows without a code.
        drop_short: Drop rows with too few words.
        min_words: The minimum word count when dropping short rows.
        remove_stopwords: Remove stop words.
        ngrams: Convert the text to character n-grams.
        ngram_range: The minimum and maximum n-gram length.
        lemmatize: Replace words with their lemmas.
        stem: Replace words with their stems.
        stem_table: A Parquet table of form and lemma that overrides the built-in suffix rules.
    """

    extract_html: bool = False
    tags: tuple[str, ...] = CONTENT_TAGS
    deduplicate: bool = False
    dedup_heuristic: bool = False
    dedup_drop_all: bool = False
    dedup_blocklist: bool = False
    attach_codes: bool = False
    lowercase: bool = False
    remove_digits: bool = False
    remove_punctuation: bool = False
    remove_cookie_terms: bool = False
    remove_script_terms: bool = False
    remove_noise: bool = True
    drop_unlabelled: bool = False
    drop_short: bool = False
    min_words: int = MIN_WORDS
    remove_stopwords: bool = False
    ngrams: bool = True
    ngram_range: tuple[int, int] = (MIN_NGRAM_LENGTH, MAX_NGRAM_LENGTH)
    lemmatize: bool = False
    stem: bool = False
    stem_table: str | None = None

    def __post_init__(self):
        if self.deduplicate and len(self._chosen_policies()) != 1:
            raise ValueError(
                "Deduplication needs exactly one of heuristic, drop-all and blocklist"
            )
        if self.ngrams + self.lemmatize + self.stem > 1:
            raise ValueError("Choose at most one of n-grams, lemmas and stems")

    def _chosen_policies(self) -> list[DedupPolicy]:
        policy_flags = {
            DedupPolicy.HEURISTIC: self.dedup_heuristic,
            DedupPolicy.DROP_ALL: self.dedup_drop_all,
            DedupPolicy.BLOCKLIST: self.dedup_blocklist,
        }
        return [policy for policy, enabled in policy_flags.items() if enabled]

    @property
    def policy(self) -> DedupPolicy:
        """Return the active deduplication policy."""
        return self._chosen_policies()[0] if self.deduplicate else DedupPolicy.NONE

    def doubts(self) -> list[str]:
        """Return warnings for settings that are valid but probably unintended."""
        messages = []
        if not self.drop_unlabelled:
            messages.append(
                "Rows with a null code are kept, although no model can learn from them"
            )
        if self.remove_script_terms and not self.remove_cookie_terms:
            messages.append(
                "Script terms are only removed together with cookie terms, so they stay"
            )
        if self.stem_table and not self.stem:
            messages.append(
                "The stem table is not used, because stemming is switched off"
            )
        return messages


# Produces lowercase words without boilerplate, dropping unlabelled and short rows.
PLAIN_WORDS = CleaningSteps(
    lowercase=True,
    remove_digits=True,
    remove_punctuation=True,
    remove_cookie_terms=True,
    remove_script_terms=True,
    drop_unlabelled=True,
    drop_short=True,
    ngrams=False,
)

# For harvested pages: adds HTML extraction, heuristic deduplication, codes and stop word removal.
HTML_TO_WORDS = replace(
    PLAIN_WORDS,
    extract_html=True,
    deduplicate=True,
    dedup_heuristic=True,
    attach_codes=True,
    remove_stopwords=True,
)


def scrub(df: DataFrame, steps: CleaningSteps, resources: Resources) -> DataFrame:
    """Normalise ``text`` with the steps from ``lowercase`` through ``remove_noise``."""
    text_col = F.col("text")
    if steps.lowercase:
        text_col = F.lower(text_col)
    if steps.remove_digits:
        text_col = text.remove_digits(text_col)
    if steps.remove_punctuation:
        text_col = text.remove_punctuation(text_col)
    df = df.withColumn("text", text_col)
    if steps.remove_cookie_terms:
        df = resources.terms.remove_boilerplate(df, steps.remove_script_terms)
    return (
        df.withColumn("text", text.remove_noise(F.col("text")))
        if steps.remove_noise
        else df
    )


def scrub_and_filter(
    df: DataFrame, steps: CleaningSteps, resources: Resources
) -> DataFrame:
    """Apply the row-level steps from ``lowercase`` through ``drop_short``."""
    df = scrub(labelled(df) if steps.drop_unlabelled else df, steps, resources)
    if steps.drop_short:
        df = keep_long_texts(df, steps.min_words).drop("n_words")
    return df


def transform_tokens(
    df: DataFrame, steps: CleaningSteps, resources: Resources
) -> DataFrame:
    """Apply the enabled token steps: stop word removal, then n-grams, lemmatisation or stemming."""
    if steps.remove_stopwords:
        df = resources.terms.remove_stopwords(df)
    if steps.ngrams:
        return df.withColumn("text", gram_text(F.col("text"), *steps.ngram_range))
    if steps.lemmatize:
        return resources.lemmatiser.transform(df)
    if steps.stem and steps.stem_table:
        return resources.stemmer(steps.stem_table).transform(df).drop("n_listed")
    return df.withColumn("text", text.stem(F.col("text"))) if steps.stem else df


def clean(df: DataFrame, steps: CleaningSteps, resources: Resources) -> DataFrame:
    """Apply all enabled steps. Unrelated columns pass through unchanged."""
    return transform_tokens(
        _filter_and_deduplicate(df, steps, resources)[0], steps, resources
    )


def _filter_and_deduplicate(
    df: DataFrame, steps: CleaningSteps, resources: Resources
) -> tuple[DataFrame, DataFrame]:
    """Return the rows ready for ``transform_tokens`` and the companies removed as duplicates."""
    removed_df = empty_dataframe(resources.spark, "entity_id long")
    if steps.extract_html:
        df = df.withColumn("text", tag_text(F.col("html"), steps.tags)).drop("html")
        if steps.deduplicate:
            df = materialise(df)
    if steps.deduplicate:
        id_lists_df = None if steps.dedup_drop_all else resources.table("id_lists")
        removed_df = duplicates.removed_entities(
            duplicates.fingerprints(df), steps.policy, id_lists_df
        )
        df = duplicates.drop_entities(df, removed_df)
    if steps.attach_codes:
        df = attach_codes(df, resources.table("company_codes"))
    return scrub_and_filter(df, steps, resources), removed_df


def run_cleaning(
    source: str,
    steps: CleaningSteps,
    resources: Resources,
    *,
    output: str | None = None,
    backup: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Clean a stored corpus, write it by batch and return the companies removed as duplicates.

    An in-place run commits a new corpus version atomically: readers see all old shards or all new
    ones. A failed run can be retried unchanged and keeps its original backup. Repeating a
    completed run is idempotent. Nothing is written if a folder mixes shards with unsharded files.

    Args:
        source: The folder of shards to clean. A harvest's ``line_no`` is renamed to ``row_no``.
        output: The output folder; by default ``source`` is cleaned in place.
        backup: The folder to back up ``source`` to before anything is changed.
        schema: The schema of ``source``; defaults to all columns in its files.
    """
    spark, output = resources.spark, output or source
    version = versions.get_current_version(spark, source)
    metadata = json_round_trip({"cleaned_with": asdict(steps)})
    in_place = filesystem.qualify_path(spark, output) == filesystem.qualify_path(
        spark, source
    )
    if in_place and version.note == metadata:
        _log.warning(
            "%s has been cleaned with these settings already, and stays as it is",
            source,
        )
        return empty_dataframe(spark, "entity_id long")

    df = shards.read_shards(spark, source, schema)
    batch_ids = shards.list_batch_ids(spark, source)
    if in_place and not batch_ids and df.inputFiles():
        raise ValueError(
            f"{source} holds loose files, so cleaning it needs an output folder"
        )
    shards.require_no_unsharded_files(spark, output)
    for message in steps.doubts():
        warnings.warn(message, stacklevel=2)
    if backup:
        shards.back_up(df, backup)
    if "row_no" not in df.columns:
        df = df.withColumnRenamed("line_no", "row_no")
    cleaned_df, removed_df = _filter_and_deduplicate(df, steps, resources)
    if not steps.ngrams:
        cleaned_df = transform_tokens(cleaned_df, steps, resources)
    if (
        steps.attach_codes
        or steps.deduplicate
        or steps.lemmatize
        or STORED_SALT_COLUMN in df.columns
    ):
        cleaned_df = shards.repartition_by_batch(cleaned_df.drop(STORED_SALT_COLUMN))
    if steps.ngrams:
        # N-grams make the text 20 times larger, so sort for the writer before generating them.
        cleaned_df = transform_tokens(
            cleaned_df.sortWithinPartitions("batch_id"), steps, resources
        )
    write_options = LARGE_TEXT_OPTIONS if steps.ngrams else None
    if in_place:
        with versions.replacing(spark, version, **metadata) as path:
            shards.write_shards(cleaned_df, path, options=write_options)
    else:
        shards.write_shards(
            cleaned_df, output, replacing=batch_ids, options=write_options
        )
    return removed_df


def count_removals(
    corpus_df: DataFrame, steps: CleaningSteps, resources: Resources
) -> DataFrame:
    """Count kept and dropped rows per batch, attributing each drop to the first matching filter."""
    fingerprints_df = duplicates.fingerprints(corpus_df)
    removed_df = duplicates.removed_entities(
        fingerprints_df, steps.policy, resources.table("id_lists")
    )
    n_words = F.coalesce(text.word_count(F.col("text")), F.lit(-1))
    outcome = (
        F.when(~F.col("kept"), "duplicate")
        .when(F.col("code").isNull() & steps.drop_unlabelled, "unlabelled")
        .when((n_words < steps.min_words) & steps.drop_short, "short")
        .otherwise("kept")
    )
    normalised_df = scrub(
        duplicates.flag_survivors(corpus_df, removed_df), steps, resources
    )
    outcomes_df = normalised_df.select("batch_id", outcome.alias("fate"))
    count_exprs = (
        F.count_if(F.col("fate") == name).alias(f"n_{name}")
        for name in ("duplicate", "unlabelled", "short", "kept")
    )
    return outcomes_df.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"), *count_exprs
    )
