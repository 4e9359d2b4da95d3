"""A binary linear-chain conditional random field (CRF).

The score of a label sequence is the sum of the feature weights of every item labelled 1, plus one
transition weight for each item after the first. The transition matrix is selected by the type of
boundary between the item and its predecessor.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wirehouse.llm import ragged
from wirehouse.llm.training import minimize

NUM_BOUNDARY_TYPES = 3


class LabelledSequences(NamedTuple):
    """Labelled training sequences, stored as flat arrays.

    `labels` and `joints` (boundary types) have one entry per item. Features are stored as sparse
    index pairs: item `holders[i]` has feature `features[i]`.
    """

    lengths: np.ndarray
    labels: np.ndarray
    joints: np.ndarray
    holders: np.ndarray
    features: np.ndarray


def viterbi(
    scores: Sequence[float], boundary_types: Sequence[int], transitions: list
) -> list[bool]:
    """Decode the most likely labels from per-item summed feature weights. Ties go to label 0."""
    if not scores:
        return []
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score, boundary_type in zip(scores[1:], boundary_types[1:], strict=True):
        (trans_00, trans_01), (trans_10, trans_11) = transitions[boundary_type]
        to_0 = (best_0 + trans_00, best_1 + trans_10)
        to_1 = (best_0 + trans_01, best_1 + trans_11)
        backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
        best_0, best_1 = max(to_0), max(to_1) + score
    labels = [best_1 > best_0]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


def negative_log_likelihood(
    sequences: LabelledSequences, weights: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its gradients with forward-backward, vectorized across sequences."""
    labels = sequences.labels
    num_items = len(sequences.labels)
    positions = ragged.segment_positions(sequences.lengths)
    steps = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )[1:]
    scores = np.outer(
        np.bincount(sequences.holders, weights[sequences.features], num_items), [0, 1]
    )
    log_potentials = transitions[sequences.joints] + scores[:, None, :]

    forward = scores.astype(float)
    backward = np.zeros((num_items, 2))
    for idx in steps:
        forward[idx] = np.logaddexp.reduce(
            forward[idx - 1, :, None] + log_potentials[idx], axis=1
        )
    for idx in reversed(steps):
        backward[idx - 1] = np.logaddexp.reduce(
            log_potentials[idx] + backward[idx, None, :], axis=2
        )
    log_partition = np.logaddexp.reduce(forward + backward, axis=1)

    edge_idx = np.flatnonzero(positions)
    item_errors = np.exp(forward[:, 1] + backward[:, 1] - log_partition) - labels
    edge_scores = (
        forward[edge_idx - 1, :, None]
        + log_potentials[edge_idx]
        + backward[edge_idx, None, :]
    )
    edge_errors = np.exp(edge_scores - log_partition[edge_idx, None, None])
    edge_errors[np.arange(len(edge_idx)), labels[edge_idx - 1], labels[edge_idx]] -= 1
    gold_transitions = transitions[
        sequences.joints[edge_idx], labels[edge_idx - 1], labels[edge_idx]
    ]
    return (
        log_partition[positions == 0].sum()
        - scores[:, 1] @ labels
        - gold_transitions.sum(),
        np.bincount(sequences.features, item_errors[sequences.holders], len(weights)),
        np.stack(
            [
                edge_errors[sequences.joints[edge_idx] == i].sum(axis=0)
                for i in range(NUM_BOUNDARY_TYPES)
            ]
        ),
    )


def fit(
    sequences: LabelledSequences, feature_count: int, penalty: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights by maximum likelihood with L2 regularization."""

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:feature_count], params[feature_count:].reshape(
            NUM_BOUNDARY_TYPES, 2, 2
        )

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, weight_grad, transition_grad = negative_log_likelihood(
            sequences, *unpack_params(params)
        )
        gradient = np.append(weight_grad, transition_grad)
        return nll + penalty / 2 * (params @ params), gradient + penalty * params

    return unpack_params(
        minimize(loss, np.zeros(feature_count + 4 * NUM_BOUNDARY_TYPES))
    )
