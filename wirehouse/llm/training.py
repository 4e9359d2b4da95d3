"""Training data selection and optimizers for fitting small models on bounded samples."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.llm.frames import broadcast_if_small, text_or_empty

# Maps a parameter vector to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fold(document_id: Column | str, num_folds: int) -> Column:
    """Assign a document to a fold using the CRC-32 of its id as a string, modulo `num_folds`."""
    return (
        F.crc32(F.concat(F.lit(""), document_id).cast("string").cast("binary"))
        % num_folds
    )


def binary_labels(
    labels: DataFrame, label_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Return one binary `label` per `id`, dropping nulls and resolving conflicting labels to 1."""
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).dropna()
    label = (F.col("label").cast("int") > 0).cast("int")
    return valid_labels.groupBy("id").agg(F.max(label).alias("label"))


def join_texts(
    labels: DataFrame, docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Inner join documents with their labels, returning `id`, `label` and `text`."""
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    return texts.join(broadcast_if_small(labels), "id")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `id`, deterministically across clusters."""
    return df.orderBy(F.xxhash64("id"), "id").limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def minimize(
    objective: Objective, initial_params: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Return the parameters that minimize a smooth convex function, using L-BFGS."""
    params, history = initial_params, deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        direction = -_newton_step(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            trial_params = params + step_size * direction
            trial_loss, trial_gradient = objective(trial_params)
            if trial_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return params
        if (trial_params - params) @ (trial_gradient - gradient) > 1e-12:
            history.append((trial_params - params, trial_gradient - gradient))
        improvement = loss - trial_loss
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
        if improvement <= 1e-6 * max(1, abs(loss)):
            break
    return params


def _newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    step, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        step += (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
    return step


class Adam:
    """Adam (adaptive moment estimation) optimizer. Updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
