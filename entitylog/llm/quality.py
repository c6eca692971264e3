"""Quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into quantile bins. Cyclic boosting visits the features in
turn and adds a shallow tree over one feature's bins at a time, so all trees of a
feature add up to one lookup table; pairs of features get small two-way tables
the same way. A score is the sum of table entries, through a logistic function.

Inputs and odd rows: a NULL text counts as empty and gets a score like any other;
labels that are NULL or whose document is missing are not learned from; with no
usable labels every score is 0.5 and no document is dropped. Repeated rows are scored once each. Only
the named columns are read, so extra columns do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entitylog.llm.frames import documents, drawn, whole_text
from entitylog.llm.words import SPACES, SYMBOLS, byte_counts, duplicate_lines, repeated_words
from entitylog.sources.tables import read_table

# The classifier learns from at most about this many labelled documents.
TRAINING_ROWS = 20_000
ACCEPT = 0.7
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE = 120, 40, 0.15

_UPPER = np.arange(65, 91)
_LOWER = np.arange(97, 123)
_DIGITS = np.arange(48, 58)


def text_features(text: str) -> list[float]:
    """Shares of character classes, lengths and repetition of one text."""
    data = text.encode("utf-8", "replace")
    counts = byte_counts(data)
    words = data.split()
    n, size = max(len(words), 1), max(len(data), 1)
    solid = max(size - int(counts[SPACES].sum()), 1)
    lines = text.count("\n") + 1
    return [
        np.log1p(len(words)),
        solid / n,
        counts[_UPPER].sum() / solid,
        counts[_LOWER].sum() / solid,
        counts[_DIGITS].sum() / solid,
        counts[SYMBOLS].sum() / solid,
        counts[124] / n,  # table bars
        counts[33] / n,  # exclamation marks
        (counts[44] + counts[46]) / n,
        counts[128:].sum() / solid,
        n / lines,
        len(set(words)) / n,
        duplicate_lines(text) / lines,
        repeated_words(words) / n,
    ]


def _feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    return compute(text)


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and lookup tables; a score adds one entry per table."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int, np.ndarray]]  # two features and their table
    learned: int  # labelled rows it was trained on

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = _binned(rows, self.edges)
        total = np.full(len(rows), self.base)
        for j, table in enumerate(self.tables):
            total += table[bins[:, j]]
        coarse = bins * PAIR_BINS // BINS
        for i, j, table in self.pairs:
            total += table[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, rows[:, j], side="right") for j, e in enumerate(edges)], axis=1)


def _best_cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins; place 0 means no cut."""
    g, h = grad.cumsum()[:-1], hess.cumsum()[:-1]
    if not len(g):
        return 0.0, 0
    all_g, all_h = grad.sum(), hess.sum()
    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
    at = int(gain.argmax())
    return float(gain[at]), at + 1 if gain[at] > 1e-9 else 0


def _shallow_tree(grad: np.ndarray, hess: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step for every bin from a tree of ``depth`` cuts in a row."""
    cut = _best_cut(grad, hess)[1] if depth else 0
    if not cut:
        return np.full(len(grad), grad.sum() / (hess.sum() + 1))
    return np.concatenate([_shallow_tree(grad[:cut], hess[:cut], depth - 1), _shallow_tree(grad[cut:], hess[cut:], depth - 1)])


def _pair_tree(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Cut one feature, then the other within each half: (gain, step for every cell)."""
    best_gain, best = 0.0, np.zeros_like(grad)
    for turned in (False, True):
        g, h = (grad.T, hess.T) if turned else (grad, hess)
        for cut in range(1, len(g)):
            gain, step = 0.0, np.empty_like(g)
            for half in (slice(None, cut), slice(cut, None)):
                side_g, side_h = g[half].sum(0), h[half].sum(0)
                gain += _best_cut(side_g, side_h)[0] + side_g.sum() ** 2 / (side_h.sum() + 1)
                step[half] = _shallow_tree(side_g, side_h, 1)
            if gain > best_gain:
                best_gain, best = gain, step.T if turned else step
    return best_gain, best


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Train on feature rows and 0/1 labels."""
    width = rows.shape[1]
    edges = [np.quantile(rows[:, j], np.arange(1, BINS) / BINS) if len(rows) else np.zeros(BINS - 1) for j in range(width)]
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    tables, bins = np.zeros((width, BINS)), _binned(rows, edges)
    total = np.full(len(rows), base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS if len(rows) else 0):
        for j in range(width):
            grad, hess = slopes()
            step = RATE * _shallow_tree(np.bincount(bins[:, j], grad, BINS), np.bincount(bins[:, j], hess, BINS))
            tables[j] += step
            total += step[bins[:, j]]

    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i in range(width) for j in range(i)}

    def grid(values: np.ndarray, cell: np.ndarray) -> np.ndarray:
        return np.bincount(cell, values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    grad, hess = slopes()
    ranked = sorted(cells, key=lambda p: -_pair_tree(grid(grad, cells[p]), grid(hess, cells[p]))[0])
    pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in ranked[:PAIRS]} if len(rows) else {}
    for _ in range(PAIR_ROUNDS):
        for p, table in pairs.items():
            grad, hess = slopes()
            step = RATE * _pair_tree(grid(grad, cells[p]), grid(hess, cells[p]))[1]
            table += step
            total += step.ravel()[cells[p]]
    return AdditiveModel(base, edges, tables, [(i, j, t) for (i, j), t in pairs.items()], len(rows))


def held_out(doc_id: Column) -> Column:
    """Rows never learned from: a quarter of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on the labelled documents that are not held out, or a hashed sample of about ``rows`` of them."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = usable.count()
    if known > rows:
        usable = usable.where(drawn(F.col("doc_id"), rows / known))
    # At most about ``rows`` ids and labels, so the broadcast and the collected features are bounded.
    found = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select(
        "doc_id", "quality", _feature_column(whole_text(F.col("text"))).alias("features"))
    table = found.toPandas().sort_values("doc_id", kind="stable")
    features = np.array(table["features"].tolist(), dtype=float).reshape(len(table), len(text_features("")))
    return fit(features, table["quality"].to_numpy(dtype=float))


def score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is of good quality."""
    @F.pandas_udf("double")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts], dtype=float).reshape(len(texts), -1)))

    return compute(whole_text(text))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score, learned from the labels that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= ACCEPT, 1).otherwise(0))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier, learned from ``labels``, rejects."""
    model = train(docs, labels)
    return docs.where(score(docs["text"], model) >= ACCEPT) if model.learned else docs
