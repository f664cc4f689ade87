"""A linear-chain conditional random field over batches of sequences (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from webtally.llm.arrays import offsets_of, sequence_ids, positions_in_sequence

LEARNING_RATE = 0.1
TRANSITION_RATE = 0.5
WEIGHT_PENALTY = 0.05


@dataclass(frozen=True)
class Observations:
    """Symbol sequences with sparse features. Feature `slots[i]` belongs to symbol `holders[i]`."""

    symbols: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    slots: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with feature weights `weights[label, slot]` and scores `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[Observations, np.ndarray]],
        num_labels: int,
        num_features: int,
    ) -> ChainCrf:
        """Maximize the L2-regularized conditional log-likelihood with AdaGrad, taking one step per labeled batch."""
        model = cls(
            np.zeros((num_labels, num_features), np.float32),
            np.zeros((num_labels, num_labels), np.float32),
        )
        weight_grad_sq_sum = np.ones_like(model.weights)
        transition_grad_sq_sum = np.ones_like(model.transitions)
        for observations, true_labels in batches:
            weight_grad, transition_grad = model.gradient(observations, true_labels)
            weight_grad -= WEIGHT_PENALTY * model.weights
            weight_grad_sq_sum += weight_grad**2
            transition_grad_sq_sum += transition_grad**2
            model.weights[:] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum)
            )
            model.transitions[:] += (
                TRANSITION_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def marginals(self, observations: Observations) -> np.ndarray:
        """Return each element's marginal label probabilities, conditioned on its whole sequence."""
        return self._expectations(observations)[0]

    def gradient(
        self, observations: Observations, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and transitions: observed minus expected counts."""
        num_labels, num_features = self.weights.shape
        marginals, expected_transitions = self._expectations(observations)
        weight_grad = np.empty_like(self.weights)
        for label in range(num_labels):
            residuals = np.bincount(
                observations.symbols, (true_labels == label) - marginals[:, label]
            )
            weight_grad[label] = np.bincount(
                observations.slots, residuals[observations.holders], num_features
            )
        non_initial_indices = np.flatnonzero(
            positions_in_sequence(observations.offsets)
        )
        observed_transitions = np.bincount(
            true_labels[non_initial_indices - 1] * num_labels
            + true_labels[non_initial_indices],
            minlength=num_labels * num_labels,
        )
        return (
            weight_grad,
            observed_transitions.reshape(num_labels, num_labels) - expected_transitions,
        )

    def _expectations(
        self, observations: Observations
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = np.stack(
            [
                np.bincount(observations.holders, row[observations.slots])
                for row in self.weights
            ],
            axis=1,
        )
        return forward_backward(
            scores, observations.symbols, observations.offsets, self.transitions
        )


def forward_backward(
    scores: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-element marginals and expected transition counts. `scores` has one row per symbol.

    Elements are packed in time-major order, longest sequence first, so that one matrix product advances all active
    sequences. Each time step is rescaled to prevent underflow at any sequence length.
    """
    time_steps = positions_in_sequence(offsets)
    length_ranks = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
    step_offsets = offsets_of(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + length_ranks[sequence_ids(offsets)]
    packed_symbols = np.empty_like(symbols)
    packed_symbols[packed_indices] = symbols

    emissions = (
        np.exp(scores - scores.max(axis=1, keepdims=True))
        .astype(np.float32)
        .take(packed_symbols, axis=0)
    )
    transition_potentials = np.exp(transitions - transitions.max())
    row_sum_matrix = np.ones_like(transition_potentials)
    starts = step_offsets.tolist()
    # For each time step after the first: its rows, and the rows of the same sequences at the previous step.
    step_slices = [
        (slice(b, c), slice(a, a + c - b))
        for a, b, c in zip(starts, starts[1:], starts[2:])
    ]

    forward = emissions / (emissions @ row_sum_matrix)
    for current, previous in step_slices:
        prior = forward[previous] @ transition_potentials
        emissions[current] /= (prior * emissions[current]) @ row_sum_matrix
        forward[current] = prior * emissions[current]

    backward = np.ones_like(forward)
    for current, previous in reversed(step_slices):
        emissions[current] *= backward[current]
        backward[previous] = emissions[current] @ transition_potentials.T

    non_initial_indices = np.flatnonzero(time_steps)
    expected_transitions = transition_potentials * (
        forward.take(packed_indices[non_initial_indices - 1], axis=0).T
        @ emissions.take(packed_indices[non_initial_indices], axis=0)
    )
    joint = forward * backward
    return (joint / (joint @ row_sum_matrix)).take(
        packed_indices, axis=0
    ), expected_transitions
