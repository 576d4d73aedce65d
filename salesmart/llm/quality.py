"""Text quality from a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, learnt by boosting shallow
trees on one feature after another, round by round. The strongest pairs of
features get tables of their own on what is left. A score is a sum of lookups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import held_out, read_table, training_sample

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 64, 12, 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.15
GOOD_SCORE = 0.5

FEATURES = (
    "words", "word_length", "distinct_words", "top_word", "repeated_words", "distinct_sentences", "upper",
    "symbols", "digits", "sentence_ends", "shouts", "line_breaks",
)


def text_features(text: str | None) -> list[float]:
    """Measures of a whole text, in the order of FEATURES. All are 0 for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts = Counter(words)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    sentences = [s for s in text.replace("\n", ".").split(".") if s.strip()]
    size = raw.sum()
    digits, upper, lower = raw[48:58].sum(), raw[65:91].sum(), raw[97:123].sum()
    plain = raw[[ord(c) for c in " \n\t.,;:'\"-()?!"]].sum()
    return [
        np.log1p(n),
        size / n,
        len(counts) / n ** 0.8,
        counts.most_common(1)[0][1] / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        len(set(sentences)) / max(1, len(sentences)),
        upper / size,
        (raw[:128].sum() - digits - upper - lower - plain) / size,
        digits / size,
        raw[ord(".")] / n,
        raw[ord("!")] / n,
        raw[ord("\n")] / n,
    ]


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, splits: int = 3) -> np.ndarray:
    """Steps per bin from a tree of up to `splits` cuts, each chosen greedily, on summed gradients and weights."""
    step = np.zeros(len(gradient))
    parts = [(0, len(gradient))]
    for _ in range(splits):
        best = (1e-9, None, 0)
        for part in parts:
            g, w = gradient[part[0]:part[1]].cumsum(), weight[part[0]:part[1]].cumsum()
            if len(g) < 2:
                continue
            left = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
            if left.max() > best[0]:
                best = (left.max(), part, part[0] + 1 + int(left.argmax()))
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    for a, b in parts:
        step[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return step


class QualityModel:
    """Bin edges and lookup tables of single features and of pairs."""

    def __init__(self, intercept: float):
        self.intercept = intercept
        self.edges: list[np.ndarray] = []
        self.pair_edges: list[np.ndarray] = []
        self.tables: list[np.ndarray] = []
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of good quality for rows of features."""
        total = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k])]
        coarse = [np.searchsorted(edges, features[:, k]) for k, edges in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def edges_of(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def fit_quality(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the tables. With fewer than two labels every text scores the one label seen (1 without rows)."""
    share = labels.mean() if len(labels) else 1.0
    if share in (0.0, 1.0):
        return QualityModel(40.0 if share else -40.0)
    model = QualityModel(float(np.log(share / (1 - share))))
    count = features.shape[1]
    model.edges = [edges_of(features[:, k], BINS) for k in range(count)]
    model.pair_edges = [edges_of(features[:, k], PAIR_BINS) for k in range(count)]
    bins = [np.searchsorted(model.edges[k], features[:, k]) for k in range(count)]
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    total = np.full(len(labels), model.intercept)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            gradient, weight = residual()
            step = RATE * shallow_tree(
                np.bincount(bins[k], gradient, len(table)), np.bincount(bins[k], weight, len(table)))
            table += step
            total += step[bins[k]]

    coarse = [np.searchsorted(edges, features[:, k]) for k, edges in enumerate(model.pair_edges)]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        return coarse[a] * shape[1] + coarse[b], shape

    gradient, weight = residual()
    gains = {}
    for a, b in combinations(range(count), 2):
        cell, shape = cells(a, b)
        size = shape[0] * shape[1]
        gains[a, b] = (np.bincount(cell, gradient, size) ** 2 / (np.bincount(cell, weight, size) + 1)).sum()
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(cells(*pair)[1])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            cell, shape = cells(*pair)
            gradient, weight = residual()
            sums = [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (gradient, weight)]
            # One cut along the first feature, then a small tree along the second on either side.
            along = sums[0].sum(axis=1).cumsum(), sums[1].sum(axis=1).cumsum()
            gain = along[0][:-1] ** 2 / (along[1][:-1] + 1) + (along[0][-1] - along[0][:-1]) ** 2 / (
                along[1][-1] - along[1][:-1] + 1)
            cut = int(gain.argmax()) + 1 if len(gain) else shape[0]
            step = np.zeros(shape)
            for rows in (slice(0, cut), slice(cut, None)):
                step[rows] = RATE * shallow_tree(sums[0][rows].sum(axis=0), sums[1][rows].sum(axis=0), splits=2)
            table += step
            total += step.reshape(-1)[cell]
    return model


def train_quality(sample: DataFrame) -> QualityModel:
    """Fit the model on a bounded sample (doc_id, text, label 0 or 1); only its features reach the driver."""

    @F.pandas_udf("array<double>")
    def features_of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text) for text in texts])

    rows = sample.select("doc_id", "label", features_of("text").alias("features")).toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    features = np.array(rows["features"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit_quality(features, rows["label"].to_numpy(dtype=float))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score whole texts (doc_id, text) from 0 to 1, higher for better quality. NULL counts as empty."""

    @F.pandas_udf("double")
    def quality(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            features = np.array([text_features(text) for text in texts], dtype=float)
            yield pd.Series(model.score(features.reshape(len(texts), len(FEATURES))))

    return documents.select("doc_id", quality(F.col("text")).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    sample = training_sample(documents, read_table(spark, folder, "labels"), "quality", TRAINING_ROWS)
    scored = score_quality(documents, train_quality(sample))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
