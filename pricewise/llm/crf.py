"""A linear-chain conditional random field in numpy: training on small tables, Viterbi decoding in batches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _padded(ids: np.ndarray, lengths: Sequence[int], fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all sequences as (sequence, step, ...), and which steps are real."""
    lengths = np.asarray(lengths)
    real = np.arange(lengths.max(initial=0)) < lengths[:, None]
    out = np.full((*real.shape, *ids.shape[1:]), fill, dtype=ids.dtype)
    out[real] = ids
    return out, real


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class LinearChainCrf:
    """Scores label sequences by per-step features and label-to-label steps.

    A step's features are row numbers of ``emission``, one in each column;
    row 0 is for absent or unseen features and stays at zero.
    """

    def __init__(self, n_features: int, n_labels: int):
        self.emission = np.zeros((n_features, n_labels))
        self.transition = np.zeros((n_labels, n_labels))

    def fit(self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray, rounds: int = 200,
            rate: float = 0.1, penalty: float = 0.02) -> LinearChainCrf:
        """Maximize the penalized likelihood of the labels by gradient steps scaled per weight (Adam)."""
        x, real = _padded(features, lengths, 0)
        y, _ = _padded(labels, lengths, 0)
        n_labels, steps = self.transition.shape[0], x.shape[1]
        gold = np.eye(n_labels)[y] * real[..., None]
        gold_steps = np.einsum("sti,stj->ij", gold[:, :-1], gold[:, 1:])
        weights = [self.emission, self.transition]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for at in range(1, rounds + 1):
            scores = self.emission[x].sum(axis=2)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, steps):
                step = _log_sum(ahead[:, t - 1, :, None] + self.transition, 1) + scores[:, t]
                ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
            for t in range(steps - 2, -1, -1):
                step = _log_sum(self.transition + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(real[:, t + 1, None], step, 0)
            total = _log_sum(ahead[:, -1], 1)
            single = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
            both = np.exp(ahead[:, :-1, :, None] + self.transition + (scores + behind)[:, 1:, None, :]
                          - total[:, None, None, None]) * real[:, 1:, None, None]
            emission = np.zeros_like(self.emission)
            np.add.at(emission, x, (gold - single)[:, :, None, :])
            emission[0] = 0
            for w, g, m, v in zip(weights, (emission, gold_steps - both.sum(axis=(0, 1))), means, squares):
                g = g - penalty * w
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w += rate * (m / (1 - 0.9 ** at)) / (np.sqrt(v / (1 - 0.99 ** at)) + 1e-8)
        return self

    def decode(self, features: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """The best label of every step, all sequences one after another (Viterbi).

        Sequences advance together, longest first, so each step works on one
        array of those still running and no sequence is padded.
        """
        lengths = np.asarray(lengths, dtype=np.int64)
        labels = np.zeros(len(features), dtype=np.int64)
        if not len(features):
            return labels
        scores = self.emission[features].sum(axis=1)
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, longest = starts[order], lengths[order]
        running = len(longest) - np.searchsorted(longest[::-1], np.arange(longest[0]), side="right")
        came = np.zeros((len(features), scores.shape[1]), dtype=np.int8)
        best = scores.copy()
        for t in range(1, longest[0]):
            at = starts[:running[t]] + t
            options = best[at - 1][:, :, None] + self.transition
            came[at] = options.argmax(axis=1)
            best[at] += options.max(axis=1)
        some = longest > 0
        ends = starts[some] + longest[some] - 1
        labels[ends] = best[ends].argmax(axis=1)
        for t in range(longest[0] - 1, 0, -1):
            at = starts[:running[t]] + t
            labels[at - 1] = came[at, labels[at]]
        return labels
