"""A linear-chain conditional random field over many sequences at once.

Sequences lie one after another in flat arrays. Each step of a recursion covers all
sequences that are long enough for it, so the longest sequence sets the number of steps.
"""

from __future__ import annotations

import numpy as np

FORBIDDEN = -1e4


class Sequences:
    """Where the sequences of a flat array lie, the longest first."""

    def __init__(self, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths = starts[order], lengths[order]
        longest = int(lengths.max()) if len(lengths) else 0
        self.open_at = np.searchsorted(-self.lengths, -np.arange(longest), side="left")  # sequences with an element there

    def steps(self) -> list[np.ndarray]:
        """For each position but the first, the places of all elements that have it."""
        return [self.starts[:n] + t for t, n in enumerate(self.open_at) if t]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class LinearChainCrf:
    """States, the weights of features for them, and of moves from one to the next.

    An element has one feature of every slot, each a row of ``weights``. ``allowed``
    says which moves there are, and ``first`` which states can begin a sequence.
    """

    def __init__(self, n_features: int, allowed: np.ndarray, first: np.ndarray):
        self.weights = np.zeros((n_features, len(allowed)))
        self.moves = np.zeros(allowed.shape)
        self.barred, self.barred_first = np.where(allowed, 0.0, FORBIDDEN), np.where(first, 0.0, FORBIDDEN)

    def emissions(self, features: list[np.ndarray]) -> np.ndarray:
        total = np.zeros((len(features[0]), self.weights.shape[1]))
        for slot in features:
            total += self.weights[slot]
        return total

    def decode(self, features: list[np.ndarray], sequences: Sequences) -> np.ndarray:
        """The likeliest state of each element, by Viterbi."""
        best = self.emissions(features)
        best[sequences.starts] += self.barred_first
        came_from = np.zeros(best.shape, np.int8)
        moves = self.moves + self.barred
        for at in sequences.steps():
            paths = best[at - 1][:, :, None] + moves
            came_from[at] = paths.argmax(1)
            best[at] += paths.max(1)
        states = np.zeros(len(best), np.int8)
        ends = sequences.starts + sequences.lengths - 1
        states[ends] = best[ends].argmax(1)
        for at in reversed(sequences.steps()):
            states[at - 1] = came_from[at, states[at]]
        return states

    def gradient(self, features: list[np.ndarray], sequences: Sequences, states: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The log-likelihood of ``states`` and its slopes, by forward and backward sums."""
        score = self.emissions(features)
        score[sequences.starts] += self.barred_first
        moves, steps = self.moves + self.barred, sequences.steps()
        ahead, behind = score.copy(), np.zeros(score.shape)
        for at in steps:
            ahead[at] += log_sum(ahead[at - 1][:, :, None] + moves, 1)
        for at in reversed(steps):
            behind[at - 1] = log_sum(moves + (score[at] + behind[at])[:, None, :], 2)
        total = np.empty(len(score))
        for start, length in zip(sequences.starts, sequences.lengths):
            total[start : start + length] = log_sum(ahead[start + length - 1], 0)
        of_elements = np.eye(score.shape[1])[states] - np.exp(ahead + behind - total[:, None])
        of_weights = np.zeros(self.weights.shape)
        for slot in features:
            np.add.at(of_weights, slot, of_elements)
        later = np.concatenate(steps) if steps else np.empty(0, int)
        pairs = np.exp(ahead[later - 1][:, :, None] + moves + (score + behind)[later][:, None, :] - total[later][:, None, None])
        of_moves = -pairs.sum(0)
        np.add.at(of_moves, (states[later - 1], states[later]), 1.0)
        chosen = score[np.arange(len(score)), states].sum() + moves[states[later - 1], states[later]].sum()
        return float(chosen - total[sequences.starts].sum()), of_weights, of_moves

    def fit(self, features: list[np.ndarray], sequences: Sequences, states: np.ndarray, steps: int = 150, rate: float = 0.1, decay: float = 0.02) -> LinearChainCrf:
        """Adam on the log-likelihood, with weights pulled towards zero."""
        values = [self.weights, self.moves]
        first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
        for step in range(1, steps + 1):
            for k, slope in enumerate(self.gradient(features, sequences, states)[1:]):
                slope = slope - decay * values[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                values[k] += rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self
