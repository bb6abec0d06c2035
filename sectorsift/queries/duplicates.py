"""Deduplication queries for companies that share the same page text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.operators import duplicates
from sectorsift.operators.duplicates import DedupPolicy
from sectorsift.operators.labels import usable
from sectorsift.sources.tables import load
from sectorsift.workspace import materialise


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's text hash, duplicate group size and position within the group."""
    members = duplicates.number_group_members(
        duplicates.fingerprints(load(spark, data_dir, "corpus"))
    )
    return members.select("row_no", "entity_id", "text_hash", "group_size", "member_no")


def duplicate_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages shared by ten or more rows, so that reviewers can flag incorrect sites."""
    fingerprints = duplicates.fingerprints(load(spark, data_dir, "corpus"), "code")
    return duplicates.build_review_list(fingerprints, load(spark, data_dir, "id_lists"))


def _deduplicate_corpus(
    spark: SparkSession, data_dir: str, policy: DedupPolicy
) -> DataFrame:
    corpus = load(spark, data_dir, "corpus")
    id_lists = load(spark, data_dir, "id_lists")
    return duplicates.deduplicate(corpus, policy, id_lists).select(
        "row_no", "entity_id", "code"
    )


def dedup_drop_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every company that has a duplicated text."""
    return _deduplicate_corpus(spark, data_dir, DedupPolicy.DROP_ALL)


def blocklist_by_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every company that has the same text as a blocklisted site."""
    return _deduplicate_corpus(spark, data_dir, DedupPolicy.BLOCKLIST)


def dedup_heuristic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership rule applied to each row's text, and whether its company is kept."""
    corpus = load(spark, data_dir, "corpus")
    fingerprints = duplicates.fingerprints(corpus)
    ownership = materialise(
        duplicates.resolve_ownership(fingerprints, load(spark, data_dir, "id_lists"))
    )
    removed_entities = ownership.filter("marked").select("entity_id").distinct()
    null_text_rows = corpus.filter(F.col("text").isNull()).select(
        "row_no", "entity_id", F.lit(None)
    )
    all_rows = ownership.select("row_no", "entity_id", "rule").union(null_text_rows)
    return duplicates.flag_survivors(all_rows, removed_entities)


def dedup_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, companies and codes retained by each policy, per top-level class."""
    corpus = load(spark, data_dir, "corpus")
    id_lists = load(spark, data_dir, "id_lists")
    policies = [DedupPolicy.NONE, DedupPolicy.HEURISTIC, DedupPolicy.DROP_ALL]
    flagged = usable(duplicates.flag_policies(corpus, policies, id_lists))
    return duplicates.compare_policies(flagged, policies, "root")
