"""Exact similarity join within families of near matches, such as pages generated from one template.

These texts have no canonical document to compare against, and no shingle is selective enough to
separate them.

1. Shingles that occur in exactly the same texts, such as those around one value of a template slot,
   are merged into a weighted *part*. This reduces a page to one part per slot with exact overlaps.
2. A family is partitioned into candidate lists by the rarest part that two similar texts could
   share. Long lists are split again by the second rarest, and so on while that reduces the cost.
3. The remaining parts are compared in tiles of bounded size. Text is never copied to a tile.

Splitting stops helping when similar texts can differ in dozens of slots. The cost is then quadratic
in the family size, but the work is still distributed over tiles and no links are missed.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorsift.llm.arrays import lengths_to_parent_indices, run_offsets
from sectorsift.llm.batches import Columns, map_groups
from sectorsift.llm.scratch import Store
from sectorsift.llm.shingles import (
    SimilarityConfig,
    find_component_roots,
    count_intersections,
    explode_shingles,
)

# Texts with more parts than this count as multiple rows towards the block size.
_PARTS_PER_SLOT = 128

# Upper limits on the ratio of cost after a split to cost before. The first split helps least, as no
# text has used any of its mismatch budget yet, but it enables the later splits.
_FIRST_SPLIT, _LATER_SPLITS = 1.5, 0.9


def link_families(
    sets: DataFrame, similarity: SimilarityConfig, block_size: int, store: Store
) -> DataFrame:
    """Return (``doc_id``, ``leader``) edges connecting each ``is_stray`` set to all similar sets.

    ``sets`` has one row per distinct text, with ``family``, ``set_no``, ``doc_id``, ``n_shingles``,
    ``is_stray`` and ``text``. A tile holds two blocks of about ``block_size`` slots each.
    """

    def link_batch(batch: pa.RecordBatch) -> Columns:
        tile_ids = batch["tile"].dictionary_encode().indices.to_numpy()
        bounds = itertools.pairwise(run_offsets(tile_ids))
        roots = [
            start + _find_tile_roots(batch[start:end], similarity)
            for start, end in bounds
        ]
        return {
            "doc_id": batch["doc_id"],
            "leader": batch["doc_id"].take(np.concatenate(roots)),
        }

    tiles = build_family_tiles(sets, similarity, block_size, store)
    links = map_groups(tiles, "tile", link_batch, "doc_id long, leader long")
    return store(links.filter("doc_id != leader").distinct())


def build_family_tiles(
    sets: DataFrame, similarity: SimilarityConfig, block_size: int, store: Store
) -> DataFrame:
    """Assign rows to tiles so that each ``is_stray`` set shares a ``tile`` with each similar set."""
    members = store(_build_initial_lists(sets, similarity, store))
    leaf_lists = reduce(
        DataFrame.union, _iter_leaf_lists(members, similarity, block_size, store)
    )

    # Rows with is_stray go in a list's first blocks; only those need pairing with the other blocks.
    n_blocks = F.col("n_blocks")
    n_stray_blocks = F.col("n_stray_blocks")
    set_hash = F.xxhash64("set_no")
    block = F.when(F.col("is_stray"), F.pmod(set_hash, n_stray_blocks))
    block = block.otherwise(
        n_stray_blocks + F.pmod(set_hash, n_blocks - n_stray_blocks)
    )
    n_paired_blocks = F.when(F.col("is_stray"), n_blocks).otherwise(n_stray_blocks)
    other_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("other")
    block_pairs = leaf_lists.withColumn("block", block).select("*", other_block)
    tile = F.concat("list", F.sort_array(F.array("block", "other"))).cast("string")
    return block_pairs.filter("block != other OR n_blocks = 1").select(
        tile.alias("tile"),
        "doc_id",
        "n_shingles",
        "matched",
        "parts.part",
        "parts.weight",
    )


def _build_initial_lists(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build one candidate ``list`` per family, with each member's shared ``parts`` rarest first.

    A part's ``weight`` is its shingle count; ``left`` is the total weight from that part onwards.
    """
    shingles = explode_shingles(sets.select("family", "set_no", "text"), similarity)
    # A 128-bit signature identifies the sets containing a shingle without having to collect them.
    signature = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "set_no")) for seed in range(2))
    )
    shingle_stats = shingles.groupBy("family", "shingle").agg(
        F.count("*").alias("n_sets"), signature.alias("owners")
    )
    parts = shingle_stats.filter("n_sets > 1").groupBy("family", "n_sets", "owners")
    parts = parts.agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    parts = store(
        parts.drop("owners").withColumn("part", F.monotonically_increasing_id())
    )

    frequency_window = Window.partitionBy("set_no").orderBy(F.desc("n_sets"), "shingle")
    set_parts = shingles.join(parts, ["family", "shingle"])
    set_parts = set_parts.withColumn("left", F.sum("weight").over(frequency_window))
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("left", "part", "weight")), asc=False
    )
    sets_with_parts = sets.join(
        set_parts.groupBy("set_no").agg(sorted_parts.alias("parts")), "set_no"
    )
    initial_cols = {"list": F.array("family"), "matched": F.lit(0).cast("long")}
    return sets_with_parts.withColumns(initial_cols).drop("family", "text")


def _iter_leaf_lists(
    members: DataFrame, similarity: SimilarityConfig, block_size: int, store: Store
) -> Iterator[DataFrame]:
    """Yield, level by level, the members of the lists that are not worth splitting further.

    A list is keyed by its family and the parts it was split on, whose total weight is ``matched``.
    It covers the pairs whose rarest common parts are exactly those parts.
    """
    for max_cost_ratio in itertools.chain(
        [_FIRST_SPLIT], itertools.repeat(_LATER_SPLITS)
    ):
        members = store(_prune_candidates(members, similarity))
        prefix = F.slice("parts", 1, F.col("n_openings"))
        exploded = members.select("*", F.posexplode(prefix).alias("at", "opening"))
        split_costs = _plan_block_layouts(
            exploded, ["list", "opening.part"], block_size
        ).groupBy("list")
        split_costs = split_costs.agg(F.sum("work").alias("work_if_split"))
        layouts = _plan_block_layouts(members, ["list"], block_size).join(
            split_costs, "list", "left"
        )
        within_budget = F.coalesce("work_if_split", F.lit(0)) < max_cost_ratio * F.col(
            "work"
        )
        is_split = (F.col("n_blocks") > 2) & ~F.col("is_complete") & within_budget
        layouts = store(layouts.withColumn("is_split", is_split))

        yield members.join(layouts.filter("NOT is_split"), "list")
        lists_to_split = layouts.filter("is_split")
        if lists_to_split.isEmpty():
            return
        next_level_cols = {
            "list": F.array_append("list", F.col("opening.part")),
            "matched": F.col("matched") + F.col("opening.weight"),
            "parts": F.slice("parts", F.col("at") + 2, F.size("parts")),
        }
        members = members.join(lists_to_split, "list", "left_semi")
        members = members.select("*", F.posexplode(prefix).alias("at", "opening"))
        members = members.withColumns(next_level_cols).drop(
            "at", "opening", "n_openings", "has_enough"
        )


def _prune_candidates(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the members that could still be similar to the smallest set in their list.

    This is prefix filtering: the next part shared with a similar set must be among a member's first
    ``n_openings``, unless its matched overlap already meets the threshold (``has_enough``).
    """
    size = F.col("n_shingles")
    matched = F.col("matched")
    percent = similarity.percent

    def meets_threshold(overlap: Column) -> Column:
        other_size = F.greatest("smallest", overlap)
        return 100 * overlap >= percent * (size + other_size - overlap)

    min_sizes = members.groupBy("list").agg(F.min(size).alias("smallest"))
    prefix = F.filter("parts", lambda part: meets_threshold(matched + part["left"]))
    candidates = members.join(min_sizes, "list").withColumns(
        {"n_openings": F.size(prefix), "has_enough": meets_threshold(matched)}
    )
    return candidates.filter("n_openings > 0 OR has_enough").drop("smallest")


def _plan_block_layouts(
    members: DataFrame, group_cols: list[str], block_size: int
) -> DataFrame:
    """Compute the block counts and tile cost (``work``) of each list that has a pair to compare."""
    n_slots = F.floor(F.size("parts") / _PARTS_PER_SLOT) + 1
    is_stray = F.col("is_stray")
    stray_slots, other_slots = (
        F.sum(F.when(condition, n_slots).otherwise(0))
        for condition in (is_stray, ~is_stray)
    )
    n_stray_blocks = F.ceil(stray_slots / block_size)
    n_blocks = n_stray_blocks + F.ceil(other_slots / block_size)
    layouts = members.groupBy(*group_cols).agg(
        F.count("*").alias("n_members"),
        F.bool_or("has_enough").alias("is_complete"),
        n_stray_blocks.alias("n_stray_blocks"),
        n_blocks.alias("n_blocks"),
        (
            stray_slots * F.greatest(n_blocks - 1, F.lit(1.0))
            + other_slots * n_stray_blocks
        ).alias("work"),
    )
    return layouts.filter("n_members > 1 AND n_stray_blocks > 0")


def _find_tile_roots(tile: pa.RecordBatch, similarity: SimilarityConfig) -> np.ndarray:
    """Return, for each row of a tile, the index of the first row in its connected component."""
    row_idx = lengths_to_parent_indices(tile["part"].value_lengths().to_numpy())
    parts, weights = (tile[name].flatten().to_numpy() for name in ("part", "weight"))
    overlaps = tile["matched"].to_numpy() + count_intersections(
        row_idx, parts, len(tile), weights
    )
    return find_component_roots(overlaps, tile["n_shingles"].to_numpy(), similarity)
