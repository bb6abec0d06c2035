"""Block-wise training for MLlib's multilayer perceptron, with all rows weighted equally.

MLlib's own trainer caches a value per row and class, and averages over blocks rather than rows,
so its loss is the true mean only with a block size of 1. Here each pass is a single sum
aggregation. The optimiser matches MLlib's: L-BFGS with a strong Wolfe line search.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sectorsift.functions.arrow import map_arrays
from sectorsift.session import small_arrow_batches
from sectorsift.workspace import materialise

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_BLOCK_ROWS = 256
_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 10
_TOLERANCE = 1e-6
_LEAST_DECREASE, _MOST_SLOPE = 1e-4, 0.9


def scaled_blocks(examples: DataFrame, scaler: StandardScalerModel) -> DataFrame:
    """Materialise ``label_id`` and the scaled ``embedding`` as binary blocks reused by each pass."""
    scale = _make_scaling_fn(scaler)

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BLOCK_ROWS):
                labels, embeddings = batch.slice(offset, _BLOCK_ROWS).columns
                inputs = scale(embeddings)
                block = {
                    "labels": [labels.to_numpy().tobytes()],
                    "inputs": [inputs.tobytes()],
                }
                yield pa.record_batch(block)

    df = examples.select(
        F.col("label_id").cast("int"), F.col("embedding").cast("array<double>")
    )
    with small_arrow_batches(df.sparkSession):
        return materialise(
            df.mapInArrow(split_into_blocks, "labels binary, inputs binary")
        )


def _make_scaling_fn(
    scaler: StandardScalerModel,
) -> Callable[[pa.ListArray], np.ndarray]:
    """Return a function that converts embeddings to a standardised matrix."""
    means = scaler.mean.toArray()
    stds = scaler.std.toArray()
    scales = np.divide(1, stds, out=np.zeros_like(stds), where=stds != 0)
    return (
        lambda embeddings: (
            embeddings.flatten().to_numpy().reshape(len(embeddings), -1) - means
        )
        * scales
    )


def row_loss(
    scaler: StandardScalerModel, layers: Sequence[int], weights: np.ndarray
) -> Column:
    """Return the cross-entropy loss of ``label_id`` given ``embedding``, or null if unlabelled."""
    scale = _make_scaling_fn(scaler)

    def compute_losses(batch: pa.StructArray) -> pa.Array:
        layer_weights = _unpack_weights(weights, layers)
        losses = np.empty(len(batch))
        for offset in range(0, len(batch), _BLOCK_ROWS):
            labels, embeddings = batch.slice(offset, _BLOCK_ROWS).flatten()
            _, logits = _forward(scale(embeddings), layer_weights)
            label_logits = logits[
                np.arange(len(labels)), labels.fill_null(0).to_numpy()
            ]
            losses[offset : offset + _BLOCK_ROWS] = (
                np.log(np.exp(logits).sum(axis=1)) - label_logits
            )
        return pa.array(
            losses, mask=batch.field(0).is_null().to_numpy(zero_copy_only=False)
        )

    return map_arrays(F.struct("label_id", "embedding"), compute_losses, DoubleType())


def mean_loss(
    blocks: DataFrame, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss over all rows of ``scaled_blocks``, and its gradient."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows = 0
        loss = 0.0
        gradient = np.zeros_like(weights)
        layer_weights = _unpack_weights(weights, layers)
        layer_gradients = _unpack_weights(gradient, layers)
        for batch in batches:
            for labels, inputs in zip(*batch.columns):
                labels = np.frombuffer(labels.as_buffer(), np.int32)
                inputs = np.frombuffer(inputs.as_buffer()).reshape(len(labels), -1)
                n_rows = n_rows + len(labels)
                loss = loss + _accumulate_gradient(
                    inputs, labels, layer_weights, layer_gradients
                )
        yield pa.record_batch(
            {"n_rows": [n_rows], "loss": [loss], "gradient": [gradient]}
        )

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "n_rows long, loss double, gradient array<double>"
    )
    gradient_sum = Summarizer.sum(array_to_vector("gradient"))
    with small_arrow_batches(blocks.sparkSession):
        ((n_rows, loss, gradient),) = partial_sums.agg(
            F.sum("n_rows"), F.sum("loss"), gradient_sum
        ).collect()
    return loss / n_rows, gradient.toArray() / n_rows


def _unpack_weights(weights: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """View MLlib's flat weight vector as one matrix per layer: a row per input, then a bias row."""
    parts = np.split(weights, [(layers[0] + 1) * layers[1]])
    return [
        part.reshape(-1, width) for part, width in zip(parts, layers[1:], strict=True)
    ]


def _forward(
    inputs: np.ndarray, layer_weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations with a bias column, and the logits minus each row's maximum."""
    hidden_weights, output_weights = layer_weights
    with np.errstate(over="ignore"):
        hidden = 1 / (1 + np.exp(-(inputs @ hidden_weights[:-1] + hidden_weights[-1])))
    hidden_with_bias = np.column_stack([hidden, np.ones(len(inputs))])
    logits = hidden_with_bias @ output_weights
    logits -= logits.max(axis=1, keepdims=True)
    return hidden_with_bias, logits


def _accumulate_gradient(
    inputs: np.ndarray,
    labels: np.ndarray,
    layer_weights: list[np.ndarray],
    layer_gradients: list[np.ndarray],
) -> float:
    """Add a block's gradient to ``layer_gradients`` in place, and return its total loss."""
    hidden_with_bias, logits = _forward(inputs, layer_weights)
    hidden = hidden_with_bias[:, :-1]
    output_weights = layer_weights[1]
    label_indices = (np.arange(len(labels)), labels)
    label_logits = logits[label_indices]
    exp_logits = np.exp(logits, out=logits)
    exp_sums = exp_logits.sum(axis=1, keepdims=True)

    # The output deltas are exp_logits / exp_sums; it is cheaper to divide the narrower matrix.
    exp_logits[label_indices] -= exp_sums[:, 0]
    layer_gradients[1] += (hidden_with_bias / exp_sums).T @ exp_logits
    hidden_deltas = (
        exp_logits @ output_weights[:-1].T / exp_sums * hidden * (1 - hidden)
    )
    layer_gradients[0][:-1] += inputs.T @ hidden_deltas
    layer_gradients[0][-1] += hidden_deltas.sum(axis=0)
    return float(np.log(exp_sums).sum() - label_logits.sum())


class _LineSearchPoint(NamedTuple):
    """The objective evaluated at step size ``distance`` along the search direction."""

    distance: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimise(
    objective: Objective, weights: np.ndarray, max_steps: int
) -> tuple[np.ndarray, list[float]]:
    """Run L-BFGS and return the updated weights and the loss history, including the initial loss."""
    loss, gradient = objective(weights)
    losses = [loss]
    history = deque(maxlen=_HISTORY_SIZE)
    while len(losses) <= max_steps and _norm(gradient) > max(
        _TOLERANCE * losses[-1], 1e-8
    ):
        direction = -_apply_inverse_hessian(gradient, history)
        start = _LineSearchPoint(0.0, losses[-1], _dot(gradient, direction), gradient)
        step_size = 1.0 if history else 1 / _norm(direction)
        if (
            point := _line_search(objective, weights, direction, start, step_size)
        ) is None:
            if not history:
                break
            history.clear()
            continue
        step = point.distance * direction
        history.append((step, point.gradient - gradient))
        weights, gradient = weights + step, point.gradient
        losses.append(point.loss)
        if losses[0] - losses[-1] <= _TOLERANCE * losses[0]:
            break
    return weights, losses


def _dot(x: np.ndarray, y: np.ndarray) -> float:
    """Compute a single-threaded dot product; BLAS threads would contend with Spark for cores."""
    return np.einsum("i,i->", x, y)


def _norm(vector: np.ndarray) -> float:
    return np.sqrt(_dot(vector, vector))


def _apply_inverse_hessian(
    direction: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Multiply a gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (_dot(step, grad_diff) / _dot(grad_diff, grad_diff))
    for step, grad_diff in history:
        correction = alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        direction = direction + correction * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Return a point that meets the strong Wolfe conditions, or None if the trial limit is hit."""
    low = start
    high = None
    trials_left = _MAX_LINE_SEARCH_TRIALS
    while (trials_left := trials_left - 1) >= 0:
        loss, gradient = objective(weights + step_size * direction)
        point = _LineSearchPoint(step_size, loss, _dot(gradient, direction), gradient)
        was_unbracketed = high is None
        if (
            not loss <= start.loss + _LEAST_DECREASE * step_size * start.slope
            or loss >= low.loss
        ):
            high = point
        elif abs(point.slope) <= _MOST_SLOPE * abs(start.slope):
            return point
        else:
            if (
                point.slope * (1 if was_unbracketed else high.distance - low.distance)
                >= 0
            ):
                high = low
            low = point
        if high is None:
            step_size *= 1.5
        else:
            trials_left = _MAX_LINE_SEARCH_TRIALS if was_unbracketed else trials_left
            step_size = _interpolate_cubic_minimum(
                *sorted([low, high], key=lambda endpoint: endpoint.distance)
            )
    return None


def _interpolate_cubic_minimum(
    left: _LineSearchPoint, right: _LineSearchPoint
) -> float:
    """Return the step size that minimises the cubic interpolant, clipped away from the endpoints."""
    width = right.distance - left.distance
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope + 3 * (left.loss - right.loss) / width
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return right.distance - width * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
