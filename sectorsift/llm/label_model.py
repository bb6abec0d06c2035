"""Weak supervision: train a classifier from the votes of noisy labelers (Raykar et al., 2010).

The true labels are latent. An example's features determine the prior odds that it is positive, and
each labeler fires or abstains with a probability conditional on the true label.
Expectation-maximisation alternates between computing each example's posterior and updating the
feature weights and labeler firing rates. An example is a struct of:

- ``votes``: for each applicable labeler, twice its index, plus one if it fired;
- ``traits``: the indices of its active features;
- ``label``: 1.0 or 0.0 if the ground truth is known, otherwise null.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strength of each labeler's prior, as a pseudo-count of examples per class.
_PRIOR_WEIGHT = 20
_MAX_STEP_SIZE = 2.0


class Reliability(NamedTuple):
    """A labeler's firing rates on positive and negative examples."""

    on_positive: float
    on_negative: float

    @property
    def is_in_favour(self) -> bool:
        """Return whether firing is evidence for the positive class."""
        return self.on_positive > self.on_negative

    def evidence(self) -> list[float]:
        """Return the log-likelihood ratios for abstaining and firing, in that order."""
        abstain_ratio = (1 - self.on_positive) / (1 - self.on_negative)
        return [math.log(abstain_ratio), math.log(self.on_positive / self.on_negative)]


@dataclass(frozen=True)
class LabelModel:
    """A linear classifier over features and labeler votes.

    Attributes:
        reliabilities: Each labeler's firing rates, ordered by labeler index.
        weights: Each feature's contribution to the log odds, ordered by feature index.
    """

    reliabilities: dict[str, Reliability]
    weights: dict[str, float]

    def probability(self, example: Column) -> Column:
        """Return the posterior probability that an example is positive."""
        return _posterior(
            example, _array_literal(self.coefficients()), len(self.weights)
        )

    def coefficients(self) -> list[float]:
        """Return the feature weights, followed by each labeler's log-likelihood ratios."""
        evidence = (
            value for rates in self.reliabilities.values() for value in rates.evidence()
        )
        return [*self.weights.values(), *evidence]


def fit_label_model(
    example_counts: DataFrame,
    labeler_priors: Mapping[str, Reliability],
    feature_names: Sequence[str],
    max_iterations: int = 100,
    tolerance: float = 0.02,
) -> LabelModel:
    """Fit on distinct ``example`` rows weighted by ``count``, until the coefficients converge.

    The number of distinct examples is bounded by the labelers and features, regardless of corpus
    size. Each iteration runs one aggregation over them. A labeler that performs worse than chance
    is ignored rather than inverted, which prevents label switching.

    Args:
        labeler_priors: Each labeler's prior reliability, which also sets the class it votes for.
    """
    n_labelers = len(labeler_priors)
    n_features = len(feature_names)
    sizes = [4 * n_labelers, n_features, n_features**2]
    example = F.col("example")
    coefficients = F.col("coefficients")
    probability_columns = {
        "prior": _sigmoid(_sum_coefficients(example["traits"], coefficients)),
        "posterior": _posterior(example, coefficients, n_features),
    }
    stat_entries = F.inline(_expected_statistics(n_labelers, n_features))

    model = LabelModel(dict(labeler_priors), dict.fromkeys(feature_names, 0.0))
    for _ in range(max_iterations):
        previous = model.coefficients()
        inputs = example_counts.coalesce(1).withColumn(
            "coefficients", _array_literal(previous)
        )
        contributions = inputs.withColumns(probability_columns).select(stat_entries)
        sums_by_index = dict(contributions.groupBy("at").sum("value").collect())
        sums = np.array([sums_by_index.get(index, 0.0) for index in range(sum(sizes))])
        vote_counts, gradient, hessian = np.split(sums, np.cumsum(sizes)[:-1])
        weights = _newton_step(np.array(previous[:n_features]), gradient, hessian)
        model = LabelModel(
            _estimate_reliabilities(vote_counts, labeler_priors),
            dict(zip(feature_names, weights.tolist())),
        )
        if np.allclose(model.coefficients(), previous, rtol=0, atol=tolerance):
            break
    return model


def _array_literal(values: Sequence[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _sum_coefficients(indices: Column, coefficients: Column) -> Column:
    return F.aggregate(
        indices, F.lit(0.0), lambda acc, index: acc + coefficients[index]
    )


def _posterior(example: Column, coefficients: Column, n_features: int) -> Column:
    indices = F.concat(
        example["traits"], F.transform(example["votes"], lambda vote: vote + n_features)
    )
    return F.coalesce(
        example["label"], _sigmoid(_sum_coefficients(indices, coefficients))
    )


def _expected_statistics(n_labelers: int, n_features: int) -> Column:
    """Return a row's contributions to the per-class vote counts, the gradient and the Hessian."""
    example, count, prior, posterior = map(
        F.col, ("example", "count", "prior", "posterior")
    )
    features = example["traits"]
    gradient_offset = 4 * n_labelers
    hessian_offset = 4 * n_labelers + n_features

    def make_entry(index: Column, value: Column) -> Column:
        return F.struct(index.alias("at"), (count * value).alias("value"))

    def make_vote_entries(vote: Column) -> Column:
        return F.array(
            make_entry(2 * vote, posterior), make_entry(2 * vote + 1, 1 - posterior)
        )

    def make_hessian_row(i: Column) -> Column:
        row_offset = hessian_offset + n_features * i
        return F.transform(
            features, lambda j: make_entry(row_offset + j, prior * (1 - prior))
        )

    return F.concat(
        F.flatten(F.transform(example["votes"], make_vote_entries)),
        F.transform(
            features, lambda i: make_entry(gradient_offset + i, posterior - prior)
        ),
        F.flatten(F.transform(features, make_hessian_row)),
    )


def _estimate_reliabilities(
    vote_counts: np.ndarray, labeler_priors: Mapping[str, Reliability]
) -> dict[str, Reliability]:
    """Estimate each labeler's firing rates from its per-class abstain and fire counts."""
    reliabilities = {}
    for (name, prior), (abstained, fired) in zip(
        labeler_priors.items(), vote_counts.reshape(-1, 2, 2)
    ):
        hits = fired + _PRIOR_WEIGHT * np.array(prior)
        trials = fired + abstained + _PRIOR_WEIGHT
        rates = hits / trials
        if (rates[0] > rates[1]) != prior.is_in_favour:
            rates[:] = hits.sum() / trials.sum()
        reliabilities[name] = Reliability(*rates.tolist())
    return reliabilities


def _newton_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Update the weights by one damped Newton step, with an L2 penalty of ``0.5 * ||w||^2``."""
    size = len(weights)
    step = np.linalg.solve(
        hessian.reshape(size, size) + np.eye(size), gradient - weights
    )
    return weights + step / max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
