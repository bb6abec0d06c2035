"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
but the last preserve the input columns, update ``n_chars`` when the text changes, and return an
empty DataFrame for empty input. Every stage processes very long texts without truncation.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.llm import (
    bpe,
    decontamination,
    near_duplicates,
    quality,
    substrings,
    tables,
)
from sectorsift.llm.scratch import materialise_result, passing_results, scratch
from sectorsift.llm.vocabulary import load_standard_vocabulary
from sectorsift.session import build_session


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], output_col: str
) -> DataFrame:
    """Replace ``text`` with the transform's ``output_col``, nesting other columns to avoid clashes."""
    metadata_df = docs.drop("text")
    transformed_df = transform(
        docs.select("doc_id", "text", F.struct(metadata_df["*"]).alias("others"))
    )
    columns = {name: F.col("others")[name] for name in metadata_df.columns} | {
        "text": F.col(output_col)
    }
    if "n_chars" in columns:
        text_changed = F.col(output_col) != F.col("text")
        columns["n_chars"] = F.when(text_changed, F.length(output_col)).otherwise(
            columns["n_chars"]
        )
    return transformed_df.select(*(columns[name].alias(name) for name in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules, including blank ones."""
    return _apply_text_transform(
        docs, lambda df: quality.clean_lines(df).filter("kept"), "clean_text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the first document per cluster.

    Duplicate rows are kept once. Rows with blank text or no id are not clustered and are retained.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and drop documents left empty.

    Rows with blank text or no id pass through unchanged.
    """

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        return substrings.remove_repeated_substrings(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        )

    return _apply_text_transform(docs, deduplicate_substrings, "kept_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with blank text are retained."""
    return decontamination.drop_contaminated(
        docs, tables.load(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``. A null text has no tokens.

    For round-trip validation, ``decoded_sha256`` holds the hash of the text decoded from the ids.
    """
    vocabulary = load_standard_vocabulary(spark)
    tokens_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return materialise_result(tokens_df, "tokens")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materialising each stage's output as input for the next."""
    docs = tables.load_repartitioned(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    with scratch(spark, "pipeline") as materialise:
        for _, stage in filter_stages:
            with passing_results(spark):
                docs = materialise(stage(spark, docs, sf_dir))
        return encode(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="where to write the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
