"""High-precision reference node models, solved by Newton's method, for verifying fitted models."""

from collections import Counter, defaultdict

import numpy as np

from tests import brute_force
from tests.brute_force import is_usable_code, pad_code
from tests.support import read_rows

Vector = dict[str | int, float]


class ExactNode:
    """A reference model that minimises one node's weighted, L2-regularised softmax loss."""

    def __init__(
        self, examples: list[tuple[Vector, str]], weighted: bool, n_copies: int = 1
    ):
        class_counts = Counter(target for _, target in examples)
        self.targets = sorted(class_counts)
        self._columns = {
            f: n for n, f in enumerate({f for x, _ in examples for f in x} | {None})
        }
        entries = [
            (row, self._columns[feature], value)
            for row, (x, _) in enumerate(examples)
            for feature, value in (x | {None: 1.0}).items()
        ]
        rows, columns, values = map(np.array, zip(*entries))
        one_hot = np.array(
            [[label == target for _, label in examples] for target in self.targets]
        )
        balanced_weights = np.array(
            [
                len(examples) / len(class_counts) / class_counts[label]
                for _, label in examples
            ]
        )
        weights = n_copies * (balanced_weights if weighted else 1.0)
        penalty_mask = np.arange(len(self._columns)) != self._columns[None]

        def forward(parameters):
            return np.array(
                [np.bincount(rows, p[columns] * values) for p in parameters]
            )

        def backward(errors):
            return np.array(
                [np.bincount(columns, e[rows] * values) for e in errors * weights]
            )

        self._parameters = np.zeros((len(class_counts), len(self._columns)))
        for _ in range(200):
            probs = _softmax(forward(self._parameters))
            gradient = backward(probs - one_hot) + self._parameters * penalty_mask
            if np.linalg.norm(gradient) < 1e-5:
                loss = -np.sum(weights * one_hot * np.log(probs))
                self.objective = loss + np.sum(self._parameters**2 * penalty_mask) / 2
                return

            def hessian_vector_product(direction):
                weighted_deltas = probs * forward(direction)
                return (
                    backward(weighted_deltas - probs * weighted_deltas.sum(axis=0))
                    + direction * penalty_mask
                )

            step = _conjugate_gradient(hessian_vector_product, -gradient)
            self._parameters += step / max(1, np.abs(forward(step)).max())
        raise AssertionError("Newton's method did not converge")

    def chances(self, x: Vector) -> dict[str, float]:
        indexed_features = {
            self._columns[f]: v
            for f, v in (x | {None: 1.0}).items()
            if f in self._columns
        }
        scores = self._parameters[:, list(indexed_features)] @ list(
            indexed_features.values()
        )
        return dict(zip(self.targets, _softmax(scores)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    """Approximately solve a positive definite system using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := np.sum(residual**2)) > 1e-2 * np.sum(rhs**2):
        product = matvec(direction)
        step_size = residual_norm_sq / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + np.sum(residual**2) / residual_norm_sq * direction
    return solution


def get_node_and_target(level: int, code: str) -> tuple[str, str]:
    """Return a code's node and target at ``level``."""
    return code[: level - 1], code[2:] if level == 3 else code[level - 1 : level]


def fit_exact_level(
    examples: list[tuple[Vector, str]], level: int, weighted: bool, n_copies: int = 1
) -> dict:
    """Map each node at ``level`` to an ``ExactNode`` fitted on its ``(features, code)`` pairs."""
    examples_by_node = defaultdict(list)
    for x, code in examples:
        node, target = get_node_and_target(level, code)
        examples_by_node[node].append((x, target))
    return {
        node: ExactNode(rows, weighted, n_copies)
        for node, rows in examples_by_node.items()
    }


def assert_near_optimal(
    train_examples: list[tuple[Vector, str]],
    predictions: list[tuple[Vector, str]],
    weighted: bool,
) -> None:
    """Assert that each prediction's exact probability is within 0.01 of the maximum at each level."""
    for level in (1, 2, 3):
        models = fit_exact_level(train_examples, level, weighted)
        for x, predicted in predictions:
            # A one-character code has an empty level-2 target, followed by the level-3 placeholder.
            code = predicted[0] if predicted[1:] == "XXX" else predicted
            node, target = get_node_and_target(level, code)
            if level == 3 and len(models[node].targets) == 1:
                assert predicted == node + "XXX"
            else:
                probs = models[node].chances(x)
                assert probs[target] >= max(probs.values()) - 0.01, (predicted, probs)


def load_features_and_codes(data_dir: str) -> tuple[dict, dict]:
    """Return TF-IDF features for all rows and zero-padded codes for rows with a usable code."""
    rows = read_rows(data_dir, "corpus")
    idfs = brute_force.compute_idfs([row["text"] for row in rows])
    features = {row["row_no"]: brute_force.tfidf(row["text"], idfs) for row in rows}
    return features, {
        r["row_no"]: pad_code(r["code"]) for r in rows if is_usable_code(r["code"])
    }


def embeddings(data_dir: str) -> dict[int, tuple[int, list[float]]]:
    """Map each corpus row to its in-vocabulary word count and the mean of their unit vectors."""
    unit_vectors = {}
    for row in read_rows(data_dir, "word_vectors"):
        vector = np.array(row["vector"], float)
        if len(vector) == 300 and np.isfinite(vector).all() and vector.any():
            unit_vectors[row["token"]] = vector / np.linalg.norm(vector)
    embedding_by_row = {}
    for row in read_rows(data_dir, "corpus"):
        word_vectors = [
            unit_vectors[word]
            for word in (row["text"] or "").split()
            if word in unit_vectors
        ]
        embedding_by_row[row["row_no"]] = (
            len(word_vectors),
            np.mean(word_vectors or [np.zeros(300)], axis=0).tolist(),
        )
    return embedding_by_row
