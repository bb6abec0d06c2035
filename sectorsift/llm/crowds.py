"""Exact similarity linking for documents made up mostly of high-frequency shingles.

The posting lists of these shingles are too long for pairwise comparison, and sketches cannot
separate duplicates from near misses. These documents are instead indexed by their rarest shingles,
at least one of which two similar sets must share (prefix filtering). Posting lists with the same
most representative member, the centre, form a neighbourhood that is compared with it in tiles.
Members connected to the centre are transitively connected to each other, so only the remaining
outliers are compared across tiles. Groups with many outliers and many candidate matches, such as
templated pages, are delegated to ``families``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.components import connected_components
from sectorsift.llm.families import link_families
from sectorsift.llm.scratch import Store
from sectorsift.llm.shingles import SimilarityConfig, link_within_tiles, sketch

# Documents with more shingles than this occupy multiple slots in a tile.
_SHINGLES_PER_SLOT = 1024

# Family members are shuffled without their text, so several fit in one slot.
_FAMILY_MEMBERS_PER_SLOT = 4

# Outliers are grouped by neighbourhood and by whether they can only match smaller sets.
_GROUP_KEY = ["centre", "remote"]


def link_skewed_sets(
    sets: DataFrame, similarity: SimilarityConfig, tile_size: int, store: Store
) -> DataFrame:
    """Return ``(doc_id, leader)`` edges that connect all similar ``sets``."""
    texts = sets.select("set_no", "doc_id", "text")

    def link_tiles(members: DataFrame, *tile_cols: str) -> DataFrame:
        tiled = members.withColumn("tile", F.xxhash64(*tile_cols))
        return store(link_within_tiles(tiled.join(texts, "set_no"), similarity))

    members = _assign_blocks(
        _find_neighbourhoods(texts, similarity, store), ["centre"], tile_size, store
    )
    centres = members.select(
        "centre", "block", F.col("centre").alias("set_no")
    ).distinct()
    block_links = link_tiles(
        members.select(centres.columns).union(centres), "centre", "block"
    )

    unmatched = block_links.filter(~F.col("with_centre")).select("centre", "set_no")
    outliers = store(
        members.filter("n_blocks > 1").join(unmatched, ["centre", "set_no"])
    )
    if outliers.isEmpty():
        return block_links.select("doc_id", "leader")
    flagged = outliers.drop("n_blocks").withColumn(
        "remote", F.expr("reach < n_shingles")
    )
    probes = _assign_blocks(flagged, _GROUP_KEY, tile_size, store)

    links = block_links.select("doc_id", "leader")
    candidates = _find_size_compatible_members(
        probes.filter("n_blocks > 1"), _GROUP_KEY, members, store
    )
    hot_keys = store(
        candidates.groupBy(*_GROUP_KEY).count().filter(F.col("count") > tile_size)
    )
    if not hot_keys.isEmpty():
        sides = (
            side.join(hot_keys, _GROUP_KEY, "left_semi")
            for side in (probes, candidates)
        )
        family_members = store(
            _merge_neighbourhoods(*sides, store).join(texts, "set_no")
        )
        block_size = tile_size * _FAMILY_MEMBERS_PER_SLOT
        links = links.union(
            link_families(family_members, similarity, block_size, store)
        )
        probes = probes.join(hot_keys, _GROUP_KEY, "left_anti")
    outlier_links = link_tiles(
        _build_outlier_tiles(probes, members, store), "centre", "party", "block"
    )
    return links.union(outlier_links.select("doc_id", "leader")).distinct()


def _build_prefix_postings(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Index each set by every shingle ``value`` that could be the rarest it shares with a match.

    ``reach`` is the size of the largest set that could match through that posting.
    """
    full_sets = sketch(texts.select("set_no", "text"), similarity, size=None)
    shingles = store(
        full_sets.select("set_no", "n_shingles", F.explode("sketch").alias("value"))
    )
    counts = store(shingles.groupBy("value").count().filter("count > 1"))
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("count", "value")), asc=False
    )
    ranked = shingles.join(counts, "value").groupBy("set_no", "n_shingles")
    ranked = ranked.agg(by_frequency_desc.alias("shared"))

    # A duplicate cluster's original has the most shingles at the cluster's frequency and no others.
    size = F.col("n_shingles")
    percent = similarity.percent
    median = F.get("shared", (size / 2).cast("int"))["count"]
    typical = F.filter(
        "shared", lambda shingle: shingle["count"].between(median / 2, median * 2)
    )
    min_overlap = F.ceil(size * percent / 100).cast("int")
    prefixes = ranked.select(
        "set_no",
        "n_shingles",
        (2 * F.size(typical) - size).alias("typicality"),
        F.slice("shared.value", min_overlap, size.cast("int")).alias("values"),
    )
    postings = prefixes.select("*", F.posexplode("values").alias("slack", "value"))
    max_size = (
        F.floor((min_overlap + F.col("slack")) * (100.0 + percent) / percent) - size
    )
    return store(
        postings.select(
            "value", "set_no", "n_shingles", "typicality", max_size.alias("reach")
        )
    )


def _find_neighbourhoods(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """For each ``centre``, return the other sets that may have a match in its posting lists."""
    postings = _build_prefix_postings(texts, similarity, store)
    posting_stats = postings.groupBy("value").agg(
        F.max(F.struct("typicality", "set_no"))["set_no"].alias("centre"),
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    candidates = postings.join(store(posting_stats), "value").filter(
        "set_no != centre AND reach >= smallest AND n_shingles <= farthest"
    )
    members = candidates.groupBy("centre", "set_no", "n_shingles")
    return store(members.agg(F.max("reach").alias("reach")))


def _assign_blocks(
    members: DataFrame, keys: list[str], tile_size: int, store: Store
) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` blocks of about ``tile_size`` slots."""
    n_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    block_counts = store(
        members.groupBy(*keys).agg(F.ceil(n_slots / tile_size).alias("n_blocks"))
    )
    block = F.pmod(F.xxhash64("set_no"), "n_blocks")
    return store(members.join(block_counts, keys).withColumn("block", block))


def _find_size_compatible_members(
    outliers: DataFrame, keys: list[str], members: DataFrame, store: Store
) -> DataFrame:
    """For each outlier group, return the neighbourhood members that pass its size filter."""
    bounds = outliers.groupBy(*keys).agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates = members.join(store(bounds), "centre")
    return candidates.filter("reach >= smallest AND n_shingles <= farthest")


def _merge_neighbourhoods(
    outliers: DataFrame, candidates: DataFrame, store: Store
) -> DataFrame:
    """Merge overlapping neighbourhoods so that each set belongs to exactly one ``family``."""
    columns = ["centre", "set_no", "n_shingles"]
    flagged = outliers.select(*columns, F.lit(True).alias("is_stray"))
    members = store(flagged.union(candidates.select(*columns, F.lit(False))))
    sets = members.groupBy("set_no", "n_shingles")
    sets = store(
        sets.agg(F.bool_or("is_stray").alias("is_stray"), F.min("centre").alias("node"))
    )
    overlaps = members.join(sets, "set_no").select("centre", "node").distinct()
    with_roots = sets.join(connected_components(overlaps, store), "node", "left")
    return with_roots.withColumn("family", F.coalesce("root", "node")).drop(
        "root", "node"
    )


def _build_outlier_tiles(
    outliers: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    """Pair each batch of outliers (``party``) with its candidate matches in each ``block``."""
    outliers = outliers.withColumn("party", F.xxhash64("remote", "block")).drop("block")
    candidates = _find_size_compatible_members(
        outliers, ["centre", "party"], members, store
    )
    candidates = store(candidates.select("centre", "party", "block", "set_no"))
    replicated = outliers.join(
        candidates.drop("set_no").distinct(), ["centre", "party"]
    )
    return candidates.union(replicated.select(candidates.columns))
