"""Document quality from a linear-chain conditional random field that labels every line good or bad.

A line is described by its characters, words and repetition, and sees its
neighbours' descriptions too; the chain ties the labels of adjacent lines. A
document's quality is the mean probability of its lines to be good, weighted by
their length, put on the scale of the training labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.chains import Chains, fit_logistic, labelled_sample, logistic
from kirana.llm.text import map_rows

# Kinds of UTF-8 bytes that a line is described by.
KINDS = ("lower", "upper", "digit", "space", "stop", "symbol", "other")
FEATURES = len(KINDS) + 6


def byte_kinds() -> np.ndarray:
    def kind(b):
        c = chr(b)
        return ("other" if b >= 128 else "lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit()
                else "space" if c.isspace() else "stop" if c in ".,;:?'\"-" else "symbol")
    return np.array([KINDS.index(kind(b)) for b in range(256)], np.int64)


def line_features(text: str, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``FEATURES`` numbers for every line that isn't blank, and the lines' lengths.

    A text without such lines has a single empty one.
    """
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    rows = np.zeros((len(lines), FEATURES), np.float32)
    sizes = np.ones(len(lines))
    seen = set()
    for row, line in zip(rows, lines):
        data = np.frombuffer(line.encode(), np.uint8)
        words = line.split()
        if words:
            row[:len(KINDS)] = np.bincount(kinds[data], minlength=len(KINDS)) / len(data)
            row[-6] = np.log1p(len(words)) / 5
            row[-5] = len(data) / len(words) / 10
            row[-4] = len(set(words)) / len(words)
            row[-3] = sum(not w[-1].isalnum() for w in words) / len(words)
            row[-2] = line in seen
        row[-1] = len(words) <= 2
        seen.add(line)
    sizes[:] = [max(1, len(line)) for line in lines]
    return rows, sizes


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and after (zeros at the ends) and a constant."""
    none = np.zeros((1, rows.shape[1]), rows.dtype)
    return np.c_[rows, np.r_[none, rows[:-1]], np.r_[rows[1:], none], np.ones(len(rows), rows.dtype)]


@dataclass
class QualityModel:
    """Weights of the chain (``lines`` for features of good lines, ``moves`` between labels) and of the final scale."""

    lines: np.ndarray
    moves: np.ndarray
    scale: np.ndarray


def good_lines(inputs: np.ndarray, chains: Chains, model_lines: np.ndarray, moves: np.ndarray):
    """Probability of every line to be good (by sequence), and the expected moves between labels."""
    good = logistic(inputs @ model_lines)
    fit = chains.by_step(np.c_[1 - good, good] + 1e-12)
    state, expected_moves, _ = chains.expected(np.full(2, 0.5), np.exp(moves), fit)
    return chains.by_sequence(state)[:, 1], expected_moves


def document_level(good: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities, as log odds."""
    share = np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 6000,
                steps: int = 200, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents (label 1 is good); a document's label holds for its lines.

    Lines are described by the executors; the driver fits the weights by
    gradient steps on the likelihood of the labels. Without labelled documents,
    or with a single label, every document scores that label's share (one half if there are none).
    """
    kinds = byte_kinds()

    def start():
        def describe(text):
            rows, sizes = line_features(text or "", kinds)
            return rows.tobytes(), sizes.astype(np.float32).tobytes()
        return describe

    sample = labelled_sample(docs, labels, label_col, sample_rows, id_col, text_col)
    rows = map_rows(sample, ["id", "label"], ["text"], "rows binary, sizes binary", start).collect()
    rows.sort(key=lambda r: (r["id"], r["sizes"]))
    weights, moves = np.zeros(3 * FEATURES + 1), np.zeros((2, 2))
    labels_of = np.array([r["label"] for r in rows])
    if len(set(labels_of)) < 2:
        share = (labels_of.sum() + 0.5) / (len(labels_of) + 1)
        return QualityModel(weights, moves, np.array([0.0, np.log(share / (1 - share))]))
    features = [np.frombuffer(r["rows"], np.float32).reshape(-1, FEATURES) for r in rows]
    sizes = np.concatenate([np.frombuffer(r["sizes"], np.float32) for r in rows]).astype(float)
    inputs = np.concatenate([with_neighbours(f) for f in features]).astype(float)
    chains = Chains([len(f) for f in features])
    truth = np.repeat(labels_of, [len(f) for f in features])
    pairs = chains.by_step(truth)
    true_moves = np.zeros((2, 2))
    np.add.at(true_moves, (pairs[chains.before].astype(int), pairs[chains.after_first].astype(int)), 1)
    # Adam: gradient steps whose size adapts to each weight.
    values = np.r_[weights, moves.ravel()]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        good, expected_moves = good_lines(inputs, chains, values[:-4], values[-4:].reshape(2, 2))
        slope = np.r_[inputs.T @ (truth - good), (true_moves - expected_moves).ravel()] / len(rows) - 1e-3 * values
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, moves = values[:-4], values[-4:].reshape(2, 2)
    good, _ = good_lines(inputs, chains, weights, moves)
    return QualityModel(weights, moves, fit_logistic(document_level(good, sizes, chains.starts)[:, None], labels_of))


def quality_scorer(model: QualityModel):
    """A function from a text to its quality between 0 and 1."""
    kinds = byte_kinds()

    def score(text: str | None) -> float:
        rows, sizes = line_features(text or "", kinds)
        chains = Chains([len(rows)])
        good, _ = good_lines(with_neighbours(rows), chains, model.lines, model.moves)
        level = document_level(good, sizes, chains.starts)
        return float(logistic(level * model.scale[0] + model.scale[1])[0])
    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score`` (0 to 1). Null and empty texts score as a single empty line."""
    def start():
        score = quality_scorer(model)
        return lambda text: (score(text),)

    return map_rows(docs, [id_col], [text_col], "score double", start)


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score at least ``least``."""
    columns = docs.columns
    names = [f"c{i}" for i in range(len(columns))]

    def start():
        score = quality_scorer(model)
        return lambda text: (score(text),)

    scored = map_rows(docs.toDF(*names), names, [names[columns.index(text_col)]], "score double", start)
    return scored.where(F.col("score") >= least).drop("score").toDF(*columns)
