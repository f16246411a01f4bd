"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over sparse indicator features.

Sequences are stored in one flat array, delimited by ``offsets``. Each timestep is vectorised across all sequences, so
the Python loops only run for the length of the longest sequence.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from airlens.llm.arrays import (
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
    run_start_mask,
)


@dataclass(frozen=True)
class Features:
    """Sparse indicator features for ``size`` items in COO format: item ``items[i]`` has feature ``ids[i]``."""

    size: int
    items: np.ndarray
    ids: np.ndarray


def _order_by_timestep(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return item indices in time-major order, and (predecessor, current) slices for each timestep after the first."""
    lengths = np.diff(offsets)
    starts_by_length = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_bounds(active_counts)
    steps = zip(
        step_offsets.tolist(), step_offsets[1:].tolist(), active_counts[1:].tolist()
    )
    slices = [
        (slice(prev, prev + count), slice(curr, curr + count))
        for prev, curr, count in steps
    ]
    return (
        starts_by_length[concat_ranges(0, active_counts)]
        + parent_indices(step_offsets),
        slices,
    )


def _restore_item_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[order] = values
    return restored


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with ``weights[label, feature]`` and ``transitions[label, next label]`` in natural log space."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        """Compute the emission score of each label for each item."""
        scores = [
            np.bincount(features.items, weights[features.ids], features.size)
            for weights in self.weights
        ]
        return np.column_stack(scores).astype(float, copy=False)

    def viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring label path for each sequence. Ties go to the lower label."""
        order, steps = _order_by_timestep(offsets)
        path_scores = emissions[order]
        for prev, curr in steps:
            path_scores[curr] += (path_scores[prev, :, None] + self.transitions).max(
                axis=1
            )
        labels = path_scores.argmax(axis=1)
        for prev, curr in reversed(steps):
            labels[prev] = (
                path_scores[prev] + self.transitions.T[labels[curr]]
            ).argmax(axis=1)
        return _restore_item_order(labels, order)

    def forward_backward(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward probabilities (given the items up to it) and marginals (given its sequence)."""
        order, steps = _order_by_timestep(offsets)
        exp_transitions = np.exp(self.transitions)
        sum_matrix = np.ones_like(exp_transitions)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[order]
        forward = exp_emissions / (exp_emissions @ sum_matrix)
        for prev, curr in steps:
            message = forward[prev].dot(exp_transitions) * exp_emissions[curr]
            forward[curr] = message / message.dot(sum_matrix)
        backward = np.ones_like(forward)
        for prev, curr in reversed(steps):
            message = (backward[curr] * exp_emissions[curr]).dot(exp_transitions.T)
            backward[prev] = message / message.dot(sum_matrix)
        backward *= forward
        backward /= backward @ sum_matrix
        return _restore_item_order(forward, order), _restore_item_order(backward, order)

    def gradients(
        self, features: Features, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for weights and transitions: expected minus observed counts."""
        forward, errors = self.forward_backward(self.emissions(features), offsets)
        next_idx = np.flatnonzero(~run_start_mask(parent_indices(offsets)))
        exp_trans = np.exp(self.transitions)
        transition_grad = exp_trans * (
            forward[next_idx - 1].T
            @ (errors[next_idx] / (forward[next_idx - 1] @ exp_trans))
        )
        np.subtract.at(transition_grad, (labels[next_idx - 1], labels[next_idx]), 1)
        errors[np.arange(len(labels)), labels] -= 1
        weight_grad = [
            np.bincount(features.ids, error[features.items], self.weights.shape[1])
            for error in errors.T
        ]
        return np.array(weight_grad), transition_grad


def fit_chain_crf(
    batches: list[tuple[Features, np.ndarray, np.ndarray]],
    n_features: int,
    n_labels: int,
    n_steps: int,
    learning_rate: float = 0.2,
    l2_penalty: float = 0.01,
) -> ChainCrf:
    """Fit a CRF with ``n_steps`` AdaGrad updates, cycling through batches of (features, labels, offsets).

    With no batches, all parameters stay zero.
    """
    weights = np.zeros((n_labels, n_features), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    weight_accumulator = np.full_like(weights, 0.1)
    transition_accumulator = np.full_like(transitions, 0.1)
    reindexed_batches = []
    for features, labels, offsets in batches:
        active_ids, local_ids = np.unique(features.ids, return_inverse=True)
        local_features = Features(
            features.size, features.items.astype(np.int32), local_ids.astype(np.int32)
        )
        reindexed_batches.append((active_ids, local_features, labels, offsets))
    for active_ids, features, labels, offsets in itertools.islice(
        itertools.cycle(reindexed_batches), n_steps
    ):
        weight_grad, transition_grad = ChainCrf(
            weights[:, active_ids], transitions
        ).gradients(features, labels, offsets)
        weight_grad = weight_grad + l2_penalty * weights[:, active_ids]
        weight_accumulator[:, active_ids] += weight_grad**2
        weights[:, active_ids] -= (
            learning_rate * weight_grad / np.sqrt(weight_accumulator[:, active_ids])
        )
        transition_accumulator += transition_grad**2
        transitions -= learning_rate * transition_grad / np.sqrt(transition_accumulator)
    return ChainCrf(weights, transitions)
