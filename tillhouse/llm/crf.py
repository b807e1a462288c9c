"""A linear-chain conditional random field with two labels, 0 and 1."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.optimize import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF scoring `features @ weights` per label 1 and `transitions[a, b]` per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
    ) -> LinearChainCRF:
        """Fit by maximum conditional likelihood on arrays of shape (sequence, position, ...)."""
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate(
            [np.tensordot(labels, features, 2), transition_counts]
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = cls._of(parameters)._expectations(features)
            loss = (
                log_partition
                - observed @ parameters
                + ridge * parameters @ parameters / 2
            )
            return loss, expected - observed + ridge * parameters

        return cls._of(minimize(objective, np.zeros(len(observed))))

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences delimited by `bounds`. Ties resolve to label 1."""
        emissions = (features @ self.weights).tolist()
        paths = (
            self._viterbi(emissions[start:end])
            for start, end in pairwise(bounds.tolist())
        )
        return np.array([label for path in paths for label in path], bool)

    @classmethod
    def _of(cls, parameters: np.ndarray) -> LinearChainCRF:
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def _viterbi(self, emissions: list[float]) -> list[bool]:
        if not emissions:
            return []
        (t00, t01), (t10, t11) = self.transitions.tolist()
        score_0 = 0.0
        score_1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            to_zero = (score_0 + t00, score_1 + t10)
            to_one = (score_0 + t01, score_1 + t11)
            backpointers.append((to_zero[1] >= to_zero[0], to_one[1] >= to_one[0]))
            score_0 = max(to_zero)
            score_1 = max(to_one) + emission
        path = [score_1 >= score_0]
        for previous_labels in reversed(backpointers):
            path.append(previous_labels[path[-1]])
        return path[::-1]

    def _expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the log partition function and its gradient with the forward-backward algorithm."""
        emissions = (features @ self.weights).T
        scores = np.stack([np.zeros_like(emissions), emissions], axis=1)
        transitions = self.transitions[:, :, None]
        forward, backward = scores.copy(), scores.copy()
        for t in range(1, len(scores)):
            forward[t] += np.logaddexp.reduce(
                forward[t - 1][:, None] + transitions, axis=0
            )
            backward[-t - 1] += np.logaddexp.reduce(backward[-t] + transitions, axis=1)
        log_z = np.logaddexp.reduce(forward[-1], axis=0)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - emissions - log_z)
        expected_transitions = np.exp(
            forward[:-1, :, None] + transitions + backward[1:, None] - log_z
        ).sum((0, 3))
        return log_z.sum(), np.concatenate(
            [np.tensordot(marginals.T, features, 2), expected_transitions.ravel()]
        )
