"""Text cleaning queries: the individual steps and the pipelines that chain them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.functions import text
from sectorsift.functions.markup import tag_text
from sectorsift.functions.ngrams import gram_count, gram_text
from sectorsift.operators.labels import labelled
from sectorsift.operators.words import keep_long_texts, explode_tokens
from sectorsift.plans.cleaning import (
    HTML_TO_WORDS,
    PLAIN_WORDS,
    CleaningSteps,
    count_removals,
    run_cleaning,
)
from sectorsift.plans.variants import VariantStore
from sectorsift.sources.resources import Resources
from sectorsift.sources.shards import repartition_by_batch, read_shards, write_shards
from sectorsift.sources.tables import SCHEMAS, load, load_repartitioned, table_path
from sectorsift.workspace import new_temp_path

_DEDUPLICATED_WORDS = replace(PLAIN_WORDS, deduplicate=True, dedup_heuristic=True)


def store_as_shards(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Write a standard table as one shard per batch, and return the output path."""
    output_path = new_temp_path(spark, table_name)
    write_shards(repartition_by_batch(load(spark, data_dir, table_name)), output_path)
    return output_path


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "corpus").select("row_no", "text")


def _transform_texts(
    spark: SparkSession, data_dir: str, text_expr: Column
) -> DataFrame:
    return _load_texts(spark, data_dir).withColumn("text", text_expr)


def _ngram_summary_columns() -> list[Column]:
    """Summarise n-gram text as a count and a hash, since it is about 20 times the source length."""
    ngrams = F.col("text")
    return [
        gram_count(ngrams).alias("n_grams"),
        text.fingerprint(ngrams).alias("text_sha256"),
    ]


def extract_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of paragraphs, list items, spans and table cells from harvested pages."""
    harvest = load_repartitioned(spark, data_dir, "harvest")
    return harvest.select("row_no", tag_text(F.col("html")).alias("text"))


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each text and remove digits and punctuation."""
    return _transform_texts(spark, data_dir, text.normalise(F.col("text")))


def remove_boilerplate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate terms left by cookie banners, copyright notices and scripts."""
    return Resources(spark, data_dir).terms.remove_boilerplate(
        _load_texts(spark, data_dir)
    )


def remove_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove single-letter tokens and collapse whitespace."""
    return _transform_texts(spark, data_dir, text.remove_noise(F.col("text")))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and join the remaining tokens with spaces."""
    return Resources(spark, data_dir).terms.remove_stopwords(
        _load_texts(spark, data_dir)
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every token with its lowercase stem."""
    return _transform_texts(spark, data_dir, text.stem(F.col("text")))


def stem_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem tokens by lexicon lookup, falling back to rule-based stemming for unknown tokens."""
    stemmer = Resources(spark, data_dir).stemmer(table_path(data_dir, "lexicon"))
    return stemmer.transform(_load_texts(spark, data_dir))


def lemmatize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every token found in the lexicon with its lemma."""
    return Resources(spark, data_dir).lemmatiser.transform(_load_texts(spark, data_dir))


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each text to character n-grams of length 3 to 6, and return their count and hash."""
    return _transform_texts(spark, data_dir, gram_text(F.col("text"))).select(
        "row_no", *_ngram_summary_columns()
    )


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the corpus into one row per word or punctuation mark, with its position."""
    return explode_tokens(load_repartitioned(spark, data_dir, "corpus"))


def min_words_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the labelled rows that have at least 20 words."""
    filtered = keep_long_texts(labelled(load_repartitioned(spark, data_dir, "corpus")))
    return filtered.select("row_no", "entity_id", "code", "n_words")


def removal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped from each batch as duplicate, unlabelled or too short."""
    corpus = load_repartitioned(spark, data_dir, "corpus")
    return count_removals(corpus, _DEDUPLICATED_WORDS, Resources(spark, data_dir))


def _clean_table(
    spark: SparkSession, data_dir: str, table_name: str, steps: CleaningSteps
) -> DataFrame:
    source_path = store_as_shards(spark, data_dir, table_name)
    output_path = new_temp_path(spark, "cleaned")
    resources = Resources(spark, data_dir)
    backup_path = new_temp_path(spark, "backup")
    run_cleaning(
        source_path,
        steps,
        resources,
        output=output_path,
        backup=backup_path,
        schema=SCHEMAS[table_name],
    )
    return read_shards(spark, output_path, SCHEMAS["corpus"])


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the harvested HTML into a labelled, deduplicated corpus of plain words."""
    cleaned = _clean_table(spark, data_dir, "harvest", HTML_TO_WORDS)
    return cleaned.select("row_no", "entity_id", "batch_id", "code", "text")


def clean_corpus_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default cleaning, which removes noise and stores each text as character n-grams."""
    cleaned = _clean_table(spark, data_dir, "corpus", CleaningSteps())
    return cleaned.select("row_no", "entity_id", "code", *_ngram_summary_columns())


def build_variants(spark: SparkSession, data_dir: str) -> VariantStore:
    """Build all variants of the corpus in a new store."""
    store = VariantStore(spark, new_temp_path(spark, "variants"))
    store.build(
        load_repartitioned(spark, data_dir, "corpus"), Resources(spark, data_dir)
    )
    return store


def corpus_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the nine cleaned variants, and return their rows with a hash of each text."""
    text_hash = text.fingerprint(F.col("text")).alias("text_sha256")
    variants = build_variants(spark, data_dir).load_all()
    return variants.select("variant_id", "row_no", "entity_id", "code", text_hash)
