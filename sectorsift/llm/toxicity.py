"""A toxicity classifier regularised to reduce its sensitivity to identity terms.

The model is a logistic regression on binary word and word-prefix features, with counterfactual
logit pairing (Garg et al., 2019): identity terms in the labelled sentences are swapped, and the
resulting change in score is penalised in the loss.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sectorsift.llm.arrays import run_offsets
from sectorsift.llm.batches import Columns, map_slices, with_computed_columns
from sectorsift.llm.scratch import scratch
from sectorsift.llm.words import LOWER_ALPHANUMERIC, Words

# Lowercase terms for groups of people. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "homosexual",
        "heterosexual",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "arab", "latino", "european", "indigenous"),
    ("women", "men", "girls", "boys", "immigrants", "refugees"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)
# Every term is also swapped for this neutral word; otherwise a whole set could score equally toxic.
_UNGROUPED = "other"

_STEM_LENGTHS = (4, 5, 6, 7)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity classifier.

    Attributes:
        max_examples: The maximum number of labelled documents to train on. They are sampled by id
            hash and read in full. Only ids and labels are broadcast, so the corpus is not shuffled.
        min_evidence: The minimum G-test statistic to select a feature; 10.8 is p = 0.001.
        sparsity: The elastic net regularisation strength, scaled to the number of examples.
        identity_terms: Sets of interchangeable terms that should not affect the score.
        counterfactual_weight: The weight of a counterfactual sentence; an example has weight 1.
    """

    max_examples: int = 30_000
    min_evidence: float = 10.8
    sparsity: float = 0.1
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    counterfactual_weight: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted weights for ``features``: words, and word prefixes marked with a trailing asterisk.

    Attributes:
        n_swaps: The number of counterfactual sentences. Examples without identity terms add none.
        n_penalised: The number of swaps that changed a feature and so contributed to the penalty.
    """

    features: list[str]
    weights: np.ndarray
    intercept: float
    n_swaps: int = 0
    n_penalised: int = 0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train the classifier on documents joined to their ``toxic`` label (0 or 1) on ``doc_id``.

    Null ids and labels are ignored. Texts are deduplicated and treated as toxic if any of their
    labels is. With no predictive features or no labels, the model always predicts the base rate.
    """
    with scratch(docs.sparkSession, "toxicity") as materialise:
        examples = materialise(_sample_examples(docs, labels, config.max_examples))
        n_total, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        features = _select_features(examples, n_total, n_toxic, config)
        if not features:
            return ToxicityModel(
                [], np.zeros(0), math.log((n_toxic + 0.5) / (n_total - n_toxic + 1))
            )

        featurised = _with_feature_indices(examples, "text", features)
        entries = _sparse_entries(F.col("text"), 1.0).alias("entries")
        train_df = featurised.select("label", F.lit(1.0).alias("weight"), entries)
        pairs, n_swaps, n_penalised = (
            swap_identities(examples, config.identity_terms),
            0,
            0,
        )
        if config.counterfactual_weight:
            for column in ("sentence", "swapped"):
                pairs = _with_feature_indices(pairs, column, features)
            pairs, is_changed = materialise(pairs), F.col("sentence") != F.col(
                "swapped"
            )
            n_swaps, n_penalised = pairs.agg(
                F.count("*"), F.count_if(is_changed)
            ).first()
            train_df = train_df.union(
                _build_penalty_rows(pairs.filter(is_changed), len(features), config)
            )
        n_partitions = docs.sparkSession.sparkContext.defaultParallelism
        vectors = materialise(
            _to_sparse_vectors(train_df.repartition(n_partitions), len(features) + 1)
        )
        estimator = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=config.sparsity / math.sqrt(n_total),
            elasticNetParam=0.9,
            tol=1e-4,
        )
        model = estimator.fit(vectors)
    weights = model.coefficients.toArray()[:-1]
    return ToxicityModel(features, weights, model.intercept, n_swaps, n_penalised)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text. No other column is read or shuffled.

    Features are binary, so repeated occurrences count once. Null and empty texts get the same score
    as any other text with no matching features. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> Columns:
        row_indices, feature_indices, _ = _extract_features(
            texts, pa.array(model.features, pa.string())
        )
        logits = model.intercept + np.bincount(
            row_indices, model.weights[feature_indices], len(texts)
        )
        return {"score": np.exp(-np.logaddexp(0, -logits))}

    return with_computed_columns(docs, F.col("text"), score_batch, "score double")


def _extract_features(
    texts: pa.Array, features: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return sorted, distinct (row, feature) index pairs as two arrays, plus the feature names.

    If ``features`` is omitted, all features found in the texts are used.
    """
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    words = Words(normalised, LOWER_ALPHANUMERIC)
    encoded = words.strings.dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy()
    word_lengths = pc.utf8_length(unique_words)
    candidates = [unique_words]
    for length in _STEM_LENGTHS:
        eligible_words = pc.if_else(
            pc.greater_equal(word_lengths, length), unique_words, None
        )
        stems = pc.utf8_slice_codeunits(eligible_words, 0, length)
        candidates.append(pc.binary_join_element_wise(stems, "*", ""))
    candidates = pa.concat_arrays(candidates)
    features = candidates.drop_null().unique() if features is None else features

    feature_lookup = pc.index_in(candidates, features).fill_null(-1).to_numpy()
    feature_lookup = feature_lookup.reshape(1 + len(_STEM_LENGTHS), len(unique_words))
    match_positions = np.flatnonzero((feature_lookup >= 0).any(0)[word_ids])
    feature_indices = feature_lookup[:, word_ids[match_positions]]
    pairs = np.sort(
        (words.owners[match_positions] << 32 | feature_indices)[feature_indices >= 0]
    )
    return *np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32), features


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("double")).alias("label"))
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(sample, "doc_id")
    return labelled_docs.groupBy("text").agg(F.max("label").alias("label"))


def _select_features(
    examples: DataFrame, n_total: int, n_toxic: int, config: TrainingConfig
) -> list[str]:
    """Return the features that are significantly more frequent in toxic texts, using a G-test."""
    if n_toxic in (0, n_total):
        return []

    def count_features(batch: pa.RecordBatch) -> Columns:
        row_indices, feature_indices, features = _extract_features(batch["text"])
        toxic_counts = np.bincount(
            feature_indices, batch["label"].to_numpy()[row_indices], len(features)
        )
        return {
            "feature": features,
            "n": np.bincount(feature_indices),
            "toxic": toxic_counts,
        }

    def log_likelihood(hits: Column, trials: Column) -> Column:
        terms = (
            F.when(k > 0, k * F.log(k / trials)).otherwise(0)
            for k in (hits, trials - hits)
        )
        return sum(terms)

    counts = map_slices(
        examples, count_features, "feature string, n long, toxic double"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n, toxic = F.col("n"), F.col("toxic")
    g_statistic = 2 * (
        log_likelihood(toxic, n)
        + log_likelihood(n_toxic - toxic, n_total - n)
        - log_likelihood(F.lit(n_toxic), F.lit(n_total))
    )
    selected = counts.filter(
        (toxic / n > n_toxic / n_total) & (g_statistic >= config.min_evidence)
    )
    return sorted(row.feature for row in selected.select("feature").collect())


def _with_feature_indices(df: DataFrame, column: str, features: list[str]) -> DataFrame:
    """Replace a text column with the sorted indices of each text's features."""

    def featurise_batch(texts: pa.Array) -> Columns:
        row_indices, feature_indices, _ = _extract_features(texts, pa.array(features))
        return {
            column: np.split(
                feature_indices, np.searchsorted(row_indices, np.arange(1, len(texts)))
            )
        }

    return with_computed_columns(
        df, F.col(column), featurise_batch, f"{column} array<long>"
    )


def _sparse_entries(indices: Column, value: Column | float) -> Column:
    """Build sparse vector entries by pairing each feature index with ``value``."""
    value = F.lit(value).alias("value")
    return F.transform(
        indices, lambda index: F.struct(index.cast("int").alias("at"), value)
    )


def swap_identities(examples: DataFrame, groups: Sequence[Sequence[str]]) -> DataFrame:
    """Pair each lowercased ``sentence`` containing an identity term with its ``swapped`` variants.

    The ``share`` values sum to 1 across the swaps of one term in one sentence.
    """
    replacements = {
        term: [other for other in (*group, _UNGROUPED) if other != term]
        for group in groups
        for term in group
    }
    sentence = F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence")
    words = F.split("sentence", r"[^\p{L}\p{N}]+")
    terms = F.array_distinct(F.filter(words, lambda word: word.isin(*replacements)))
    mentions = examples.select(sentence).withColumn("term", F.explode(terms))

    new_terms = F.from_json(
        F.lit(json.dumps(replacements)), "map<string, array<string>>"
    )[F.col("term")]
    swaps = mentions.withColumns(
        {"share": 1 / F.size(new_terms), "new": F.explode(new_terms)}
    )
    term_pattern = F.concat(F.lit(r"\b\Q"), "term", F.lit(r"\E\b"))
    swapped = F.regexp_replace("sentence", term_pattern, F.col("new"))
    return swaps.select("sentence", swapped.alias("swapped"), "share")


def _build_penalty_rows(
    pairs: DataFrame, n_features: int, config: TrainingConfig
) -> DataFrame:
    """Encode the counterfactual penalty as training rows.

    A swap changes the logit by ``d``, the dot product of the weights and the feature delta. Rows
    with that delta and its negation, each under both labels, have a log loss of ``log cosh(d / 2)``
    plus a constant, minimised at ``d = 0``. An extra indicator feature cancels their intercept.
    """
    removed = F.array_except("sentence", "swapped").alias("lost")
    added = F.array_except("swapped", "sentence").alias("gained")
    deltas = pairs.groupBy(removed, added)
    deltas = deltas.agg(
        (F.sum("share") * config.counterfactual_weight / 4).alias("weight")
    )

    sign = F.col("sign")
    indicator = _sparse_entries(F.lit([n_features]), 1.0)
    entries = [
        _sparse_entries(F.col("lost"), sign),
        _sparse_entries(F.col("gained"), -sign),
        indicator,
    ]
    return (
        deltas.withColumn("sign", F.explode(F.lit([1.0, -1.0])))
        .withColumn("label", F.explode(F.lit([0.0, 1.0])))
        .select("label", "weight", F.sort_array(F.concat(*entries)))
    )


def _to_sparse_vectors(df: DataFrame, size: int) -> DataFrame:
    """Convert ``entries`` to sparse vectors by building the struct that backs ``VectorUDT``."""
    vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        F.col("entries.at").alias("indices"),
        F.col("entries.value").alias("values"),
    )
    struct_df = df.select("label", "weight", vector.alias("features"))
    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    return struct_df.mapInArrow(lambda batches: batches, schema)
