"""Near-duplicate detection with bottom-k sketches.

Each distinct text is sketched by its k smallest shingle hashes. An inverted index of those hashes
gives the overlap of any two sketches, the sketch of their union estimates their Jaccard similarity,
and candidate pairs are verified on their full shingle sets. Hot keys, whose posting lists are too
long to self-join, are handled by the exact search in ``crowds``.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.llm.components import connected_components
from sectorsift.llm.crowds import link_skewed_sets
from sectorsift.llm.documents import IDENTITY_COLUMNS, select_identity_and_text
from sectorsift.llm.scratch import Store, materialise_result, scratch
from sectorsift.llm.shingles import SimilarityConfig, link_within_tiles, sketch


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the similarity search.

    Attributes:
        sketch_size: The number of hashes (k) in a bottom-k sketch.
        miss_chance: The maximum false negative rate for a pair at the similarity threshold.
        max_list_size: The posting list length above which a hash is treated as a hot key.
        tile_size: The approximate number of skewed sets that one task compares at a time.
    """

    sketch_size: int = 64
    miss_chance: float = 1e-9
    max_list_size: int = 8
    tile_size: int = 256

    def least_estimate(self, similarity: SimilarityConfig) -> float:
        """Return the estimate cutoff with a false negative rate of at most ``miss_chance``."""
        k, p = self.sketch_size, similarity.percent / 100
        pmf = (
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            for hits in range(k + 1)
        )
        min_hits = sum(tail <= self.miss_chance for tail in itertools.accumulate(pmf))
        if not min_hits:
            raise ValueError(
                f"Sketches of {k} values are too small for a similarity of {p}"
            )
        return min_hits / k


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each connected component of similar texts is identified by its smallest id, and only that
    document is kept. Null and blank texts never match. Rows that share an id are treated as one
    document. Rows with a null id are not compared; they have a null component and are kept. Long
    texts are not truncated, and empty input gives an empty result.
    """
    texts = select_identity_and_text(docs)
    with scratch(docs.sparkSession, "sketches") as store:
        sketches = store(sketch(texts, similarity, search.sketch_size))
        comparable = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        sets = store(_build_distinct_sets(comparable))
        representatives = sets.select("digest", F.col("doc_id").alias("leader"))
        exact_edges = comparable.join(representatives, "digest").select(
            "doc_id", "leader"
        )

        min_estimate = search.least_estimate(similarity)
        candidates = _find_candidate_sets(
            sets, texts, min_estimate, search.max_list_size, store
        )
        verified_edges = _verify_pairs(
            _find_candidate_pairs(candidates, min_estimate, search.sketch_size),
            candidates,
            similarity,
        )
        skewed_edges = link_skewed_sets(
            candidates.filter("in_crowd"), similarity, search.tile_size, store
        )
        roots = connected_components(
            exact_edges.union(verified_edges).union(skewed_edges), store
        )

        result = sketches.join(roots, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
        return materialise_result(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by id and text.

    All rows with a null id are retained.
    """
    flagged = find_near_duplicates(docs, similarity, search)
    retained_docs = docs.join(
        flagged.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )
    duplicate_ids = (
        flagged.filter("kept").groupBy("doc_id").count().filter("count > 1").dropna()
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    deduplicated = retained_docs.join(
        duplicate_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return retained_docs.join(duplicate_ids, "doc_id", "left_anti").union(deduplicated)


def _build_distinct_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate by text digest, keeping the first document, and assign each set a unique id."""
    first = F.min(F.struct(*IDENTITY_COLUMNS, "n_shingles", "sketch")).alias("first")
    sets = sketches.groupBy("digest").agg(first)
    return sets.select(
        F.monotonically_increasing_id().alias("set_no"), "digest", "first.*"
    )


def _find_candidate_sets(
    sets: DataFrame,
    texts: DataFrame,
    min_estimate: float,
    max_list_size: int,
    store: Store,
) -> DataFrame:
    """Return the sets that share enough sketch hashes to possibly match, joined to their texts.

    A set is flagged ``in_crowd`` if its hot keys alone reach the threshold. Any other set shares at
    least one of its ``rare_values`` with each of its matches.
    """
    postings = sets.select("set_no", F.explode("sketch").alias("value"))
    posting_counts = store(postings.groupBy("value").count().filter("count > 1"))
    is_hot_key = F.col("count") > max_list_size
    shared = postings.join(posting_counts, "value").groupBy("set_no")
    shared = shared.agg(
        F.collect_list(F.when(~is_hot_key, F.col("value"))).alias("rare_values"),
        F.count_if(is_hot_key).alias("n_crowded"),
    )
    min_overlap = min_estimate * F.size("sketch")
    n_hot_keys = F.col("n_crowded")
    candidates = sets.join(shared, "set_no").filter(
        n_hot_keys + F.size("rare_values") >= min_overlap
    )
    with_texts = candidates.join(texts, IDENTITY_COLUMNS).dropDuplicates(
        IDENTITY_COLUMNS
    )
    return store(with_texts.withColumn("in_crowd", n_hot_keys >= min_overlap))


def _find_candidate_pairs(
    candidates: DataFrame, min_estimate: float, sketch_size: int
) -> DataFrame:
    """Return pairs from short posting lists whose estimated similarity reaches ``min_estimate``."""
    member = F.struct("set_no", "n_crowded", "in_crowd", F.size("sketch").alias("size"))
    postings = candidates.select(F.explode("rare_values").alias("value"), member)
    matches = postings.toDF("value", "one").join(
        postings.toDF("value", "other"), "value"
    )
    matches = matches.filter(
        "one.set_no < other.set_no AND NOT (one.in_crowd AND other.in_crowd)"
    )
    overlaps = matches.groupBy("one", "other").count()
    max_overlap = F.col("count") + F.least("one.n_crowded", "other.n_crowded")
    pairs = overlaps.filter(
        max_overlap >= min_estimate * F.greatest("one.size", "other.size")
    )

    sketches = candidates.select("set_no", "sketch")
    pairs = (
        pairs.select(
            F.col("one.set_no").alias("one"), F.col("other.set_no").alias("other")
        )
        .join(sketches.toDF("one", "ours"), "one")
        .join(sketches.toDF("other", "theirs"), "other")
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("ours", "theirs")), 1, sketch_size
    )
    hits = F.array_intersect(union_sketch, F.array_intersect("ours", "theirs"))
    return pairs.filter(F.size(hits) >= min_estimate * F.size(union_sketch)).select(
        "one", "other"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = pairs.select(
        F.xxhash64("one", "other").alias("tile"),
        F.col("one").alias("centre"),
        F.explode(F.array("one", "other")).alias("set_no"),
    )
    edges = link_within_tiles(members.join(candidates, "set_no"), similarity)
    return edges.select("doc_id", "leader")
