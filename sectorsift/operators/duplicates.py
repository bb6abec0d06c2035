"""Deduplication of companies that share identical page text.

Chains, domain parking services and platforms serve one page for many companies, which says nothing
about their activity. Each policy evaluates groups of identical texts and selects the companies
to remove; all rows of a removed company are dropped. Only fingerprints are shuffled, never the
texts, and null texts are not treated as duplicates.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.functions.text import fingerprint
from sectorsift.operators.lookups import lookup_join, salted_join
from sectorsift.operators.ranking import number_rows
from sectorsift.workspace import materialise

LARGE_GROUP_SIZE = 10

_MOST_PUSHED_IDS = 1000


class DedupPolicy(StrEnum):
    """Deduplication policies for companies that share a page."""

    NONE = "none"
    HEURISTIC = "heuristic"
    DROP_ALL = "drop_all"
    BLOCKLIST = "blocklist"


def fingerprints(corpus: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``row_no``, ``entity_id``, ``text_hash`` and ``extra_cols`` for non-null texts.

    The result is materialised, so the texts are read and hashed once.
    """
    text = F.col("text")
    hashed = corpus.filter(text.isNotNull()).withColumn("text_hash", fingerprint(text))
    return materialise(hashed.select("row_no", "entity_id", "text_hash", *extra_cols))


def number_group_members(prints: DataFrame) -> DataFrame:
    """Add ``group_size`` and ``member_no`` within each ``text_hash``, ordered by ``row_no``."""
    return number_rows(prints, "row_no", ["text_hash"])


def _with_list_flags(prints: DataFrame, id_lists: DataFrame) -> DataFrame:
    flags = id_lists.groupBy("entity_id").agg(
        F.bool_or(F.col("list_name") == "bad").alias("is_bad"),
        F.bool_or(F.col("list_name") == "preferred").alias("is_preferred"),
    )
    return lookup_join(prints, flags, ["entity_id"]).fillna(
        False, ["is_bad", "is_preferred"]
    )


def build_review_list(
    prints: DataFrame, id_lists: DataFrame, min_rows: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Summarise each large duplicate group, with an example company for manual review.

    ``prints`` must include the ``code`` column.
    """
    large_groups = (
        prints.groupBy("text_hash").count().filter(F.col("count") >= min_rows)
    )
    groups = _with_list_flags(
        _filter_by_hashes(prints, large_groups), id_lists
    ).groupBy("text_hash")
    return groups.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("entity_id").alias("n_entities"),
        F.count_distinct("code").alias("n_codes"),
        F.min_by("entity_id", "row_no").alias("example_entity_id"),
        F.bool_or("is_bad").alias("has_bad"),
        F.bool_or("is_preferred").alias("has_preferred"),
    )


def resolve_ownership(
    prints: DataFrame, id_lists: DataFrame, large_group_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Resolve page ownership, adding the ``rule`` applied and a removal flag, ``marked``.

    Each ``text_hash`` group uses the first matching rule:

    - ``bad``: a member is blocklisted, so all rows are marked.
    - ``preferred``: the first row of a preferred company (a public body) is kept.
    - ``large``: the group has at least ``large_group_size`` rows, and the first two are kept.
    - ``small``: the rows with the lowest ``entity_id`` are kept.
    - ``single``: the text is unique, so the row is kept.
    """
    row_no = F.col("row_no")
    entity_id = F.col("entity_id")
    group_size = F.count("*")
    first_preferred = F.min(F.when(F.col("is_preferred"), row_no))
    rule = (
        F.when(F.bool_or("is_bad"), "bad")
        .when(first_preferred.isNotNull(), "preferred")
        .when(group_size >= large_group_size, "large")
        .when(group_size > 1, "small")
    )
    groups = _with_list_flags(prints, id_lists).groupBy("text_hash")
    groups = groups.agg(
        rule.alias("rule"),
        F.coalesce(first_preferred, F.min(row_no)).alias("first"),
        F.min(entity_id).alias("lowest_entity"),
    )
    # Most texts are unique and match no rule, so filter them out before joining back.
    groups = materialise(groups.filter(F.col("rule").isNotNull()))
    large_group_rows = salted_join(
        prints, groups.filter("rule = 'large'"), ["text_hash"], "inner"
    )
    second_rows = (
        large_group_rows.filter("row_no > first")
        .groupBy("text_hash")
        .agg(F.min(row_no).alias("second"))
    )
    members = salted_join(
        prints, groups.join(second_rows, "text_hash", "left"), ["text_hash"]
    )
    should_remove = (
        F.when(F.col("rule") == "preferred", row_no != F.col("first"))
        .when(F.col("rule") == "large", row_no > F.col("second"))
        .when(F.col("rule") == "small", entity_id != F.col("lowest_entity"))
        .otherwise(F.col("rule") == "bad")
    )
    resolved = members.select(*prints.columns, "rule", should_remove.alias("marked"))
    return resolved.fillna({"rule": "single", "marked": False})


def _filter_by_hashes(prints: DataFrame, hashes: DataFrame) -> DataFrame:
    return salted_join(prints, hashes.select("text_hash"), ["text_hash"], "left_semi")


def removed_entities(
    prints: DataFrame, policy: DedupPolicy, id_lists: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``entity_id`` values that ``policy`` removes, materialised.

    ``HEURISTIC`` applies ``resolve_ownership``. ``DROP_ALL`` removes every company with a
    duplicated text. ``BLOCKLIST`` removes every company whose text matches that of a company on
    the ``bad`` list.
    """
    if policy in (DedupPolicy.HEURISTIC, DedupPolicy.BLOCKLIST) and id_lists is None:
        raise ValueError(
            f"The {policy} policy needs the lists of bad and preferred companies"
        )
    match DedupPolicy(policy):
        case DedupPolicy.HEURISTIC:
            rows_to_remove = resolve_ownership(prints, id_lists).filter("marked")
        case DedupPolicy.DROP_ALL:
            duplicate_hashes = (
                prints.groupBy("text_hash").count().filter(F.col("count") > 1)
            )
            rows_to_remove = _filter_by_hashes(prints, duplicate_hashes)
        case DedupPolicy.BLOCKLIST:
            blocklisted = _with_list_flags(prints, id_lists).filter("is_bad")
            rows_to_remove = _filter_by_hashes(
                prints, blocklisted.select("text_hash").distinct()
            )
        case DedupPolicy.NONE:
            rows_to_remove = prints.filter(F.lit(False))
    return materialise(rows_to_remove.select("entity_id").distinct())


def drop_entities(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Drop all rows whose ``entity_id`` is in ``entities``, a table of distinct IDs."""
    return lookup_join(df, entities, ["entity_id"], "left_anti")


def filter_by_entities(stored: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the rows that ``drop_entities`` would drop.

    A short ID list is pushed down to the Parquet reader so that it can skip row groups.
    """
    id_rows = entities.select("entity_id").dropna().take(_MOST_PUSHED_IDS + 1)
    if len(id_rows) > _MOST_PUSHED_IDS:
        return lookup_join(stored, entities, ["entity_id"], "left_semi")
    return stored.filter(F.col("entity_id").isin([row.entity_id for row in id_rows]))


def flag_survivors(df: DataFrame, entities: DataFrame, name: str = "kept") -> DataFrame:
    """Add a boolean column indicating whether ``drop_entities`` would keep the row."""
    flagged = lookup_join(df, entities.withColumn(name, F.lit(False)), ["entity_id"])
    return flagged.fillna(True, [name])


def deduplicate(
    corpus: DataFrame, policy: DedupPolicy, id_lists: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``corpus`` that ``policy`` keeps. ``corpus`` is read twice."""
    if policy == DedupPolicy.NONE:
        return corpus
    return drop_entities(
        corpus, removed_entities(fingerprints(corpus), policy, id_lists)
    )


def flag_policies(
    corpus: DataFrame,
    policies: Sequence[DedupPolicy],
    id_lists: DataFrame | None = None,
) -> DataFrame:
    """Add a column ``survives_<policy>`` for each of ``policies``, hashing the texts once."""
    prints = fingerprints(corpus)
    jobs = [partial(removed_entities, prints, policy, id_lists) for policy in policies]
    removals = zip(policies, run_concurrently(corpus.sparkSession, jobs))
    removed = reduce(
        DataFrame.union, (ids.withColumn("by", F.lit(p.value)) for p, ids in removals)
    )
    flags = {
        f"survives_{policy}": F.bool_and(F.col("by") != policy.value)
        for policy in policies
    }
    entity_flags = removed.groupBy("entity_id").agg(
        *(v.alias(name) for name, v in flags.items())
    )
    return lookup_join(corpus, entity_flags, ["entity_id"]).fillna(True, list(flags))


def compare_policies(
    flagged: DataFrame, policies: Sequence[DedupPolicy], group_col: str
) -> DataFrame:
    """Compute retention per ``policy`` and ``group_col`` from the output of ``flag_policies``."""
    policy_flags = (
        F.struct(
            F.lit(policy.value).alias("policy"),
            F.col(f"survives_{policy}").alias("kept"),
        )
        for policy in policies
    )
    is_retained = F.col("kept")
    return (
        flagged.select(group_col, "entity_id", "code", F.inline(F.array(*policy_flags)))
        .groupBy("policy", group_col)
        .agg(
            F.count_if(is_retained).alias("n_rows"),
            F.count_distinct(F.when(is_retained, F.col("entity_id"))).alias(
                "n_entities"
            ),
            F.count_distinct(F.when(is_retained, F.col("code"))).alias("n_codes"),
            (F.count_if(is_retained) / F.count("*")).alias("kept_share"),
        )
    )
