"""Forward and backward recursions over many sequences at once, and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Chains:
    """Sequences laid side by side, longest first, so that one step moves every one of them on by an element.

    Arrays of elements come in sequence after sequence and are kept step after
    step; :meth:`by_step` and :meth:`by_sequence` convert between the two.
    Every sequence has at least one element.
    """

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        running = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]  # sequences that have an element at each step
        self.first = np.r_[0, np.cumsum(running)]
        self.running = running
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        element_rank = np.repeat(rank, lengths)
        self.place = self.first[step] + element_rank
        self.before = (self.first[step - 1] + element_rank)[step > 0]  # place of the element before, for all but first ones
        self.after_first = self.place[step > 0]
        self.starts = np.cumsum(lengths) - lengths

    def by_step(self, values: np.ndarray) -> np.ndarray:
        out = np.empty_like(values)
        out[self.place] = values
        return out

    def by_sequence(self, values: np.ndarray) -> np.ndarray:
        return values[self.place]

    def forward(self, first: np.ndarray, step: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State weights after each element, scaled to sum to 1, and the scales.

        ``first`` weighs the states before the first element, ``step`` the moves
        between states, ``fit`` (by step) how well each state suits each element. A
        sequence's total weight is the product of its scales.
        """
        state, scale = np.empty_like(fit), np.empty(len(fit), fit.dtype)
        for t, count in enumerate(self.running):
            at = self.first[t]
            reached = first if t == 0 else state[self.first[t - 1]:self.first[t - 1] + count] @ step
            now = reached * fit[at:at + count]
            total = now.sum(axis=1)
            scale[at:at + count] = total
            state[at:at + count] = now / total[:, None]
        return state, scale

    def backward(self, step: np.ndarray, fit: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """What follows each element, given its state, scaled as in :meth:`forward`."""
        ahead = np.ones_like(fit)
        scaled = fit / scale[:, None]
        for t in range(len(self.running) - 2, -1, -1):
            at, count = self.first[t + 1], self.running[t + 1]
            ahead[self.first[t]:self.first[t] + count] = (scaled[at:at + count] * ahead[at:at + count]) @ step.T
        return ahead

    def expected(self, first: np.ndarray, step: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each element's state probabilities (by step), the expected moves between states, and the scales."""
        state, scale = self.forward(first, step, fit)
        ahead = self.backward(step, fit, scale)
        reached = (fit * ahead / scale[:, None])[self.after_first]
        return state * ahead, step * (state[self.before].T @ reached), scale


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, decay: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights, the last one for a constant, of a logistic regression with quadratic decay (Newton's method)."""
    x = np.c_[inputs, np.ones(len(inputs))]
    weights = np.zeros(x.shape[1])
    kept = np.diag(np.r_[np.full(x.shape[1] - 1, decay), 1e-3])
    for _ in range(steps):
        chance = logistic(x @ weights)
        slope = x.T @ (labels - chance) - kept @ weights
        weights += np.linalg.solve(x.T @ (x * (chance * (1 - chance))[:, None]) + kept, slope)
    return weights


def logistic(values):
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def id_remainder(id_col: str, divisor: int) -> Column:
    """The checksum (crc32) of an id as text, modulo ``divisor``: a fixed way to hold documents out; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, id_col: str, text_col: str) -> DataFrame:
    """``id, text, label`` of at most ``rows`` labelled documents, chosen by a hash of the id."""
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")
