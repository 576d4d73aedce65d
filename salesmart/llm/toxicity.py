"""Toxicity scores from character n-grams.

A linear classifier over the presence of character n-grams, each scaled by its
naive Bayes log-count ratio. N-grams that say little have a ratio near 0 and
are left out, so long harmless texts collect no noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import held_out, read_table, training_sample

LENGTHS = (4, 5)
HASH_BITS = 22
#: Labelled documents to learn from, at most.
TRAINING_ROWS = 10_000
#: An n-gram counts if so many training documents hold it and its log-count ratio is at least so far from 0.
LEAST_DOCUMENTS, LEAST_RATIO = 4, 1.0
TOXIC_SCORE = 0.7

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(text: str) -> np.ndarray:
    """Hashes of the character n-grams of the lower-cased text, repeats included."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    rolling, found = chars, []
    for n in range(2, LENGTHS[-1] + 1):
        if len(chars) < n:
            break
        rolling = rolling[:-1] * MULTIPLIER + chars[n - 1:]
        if n in LENGTHS:
            mixed = (rolling ^ (rolling >> np.uint64(29))) * MULTIPLIER
            found.append((mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    return np.concatenate(found) if found else np.empty(0, np.int64)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each n-gram, summed over the task."""
    counts = np.zeros((2, 1 << HASH_BITS), dtype=np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counts[label, np.unique(ngram_hashes(text.as_py()))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    for at in range(0, len(seen), 50_000):
        part = seen[at:at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])], names=["ngram", "clean", "toxic"])


def fit_logistic(
    rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, steps: int = 300, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression over present features times their scale.

    `rows` hold the features present in each document. Accelerated gradient
    descent, whose step follows from the largest eigenvalue of the data.
    """
    row = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    # The last column is the intercept.
    column = np.concatenate([np.append(r, len(scale)) for r in rows])
    values = np.append(scale, 1.0)[column]
    width = len(scale) + 1

    def forward(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, values * weights[column], len(rows))

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, values * errors[row], width) / len(rows)

    direction = np.ones(width)
    for _ in range(12):
        direction = backward(forward(direction / np.linalg.norm(direction)))
    step = 1 / (0.3 * np.linalg.norm(direction) + decay)
    penalty = np.append(np.full(len(scale), decay), 0.0)
    weights = ahead = np.zeros(width)
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(forward(ahead), -40, 40))) - labels
        new = ahead - step * (backward(error) + penalty * ahead)
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights[:-1] * scale, float(weights[-1])


class ToxicityModel:
    """Weights of hashed n-grams; scores are probabilities."""

    def __init__(self, ngrams: np.ndarray, weights: np.ndarray, intercept: float):
        self.ngrams, self.weights, self.intercept = ngrams, weights, intercept

    def scorer(self):
        """A function from texts to scores; the full weight table exists once per task."""
        table = np.zeros(1 << HASH_BITS, dtype=np.float32)
        table[self.ngrams] = self.weights

        def score(text: str | None) -> float:
            hashes = ngram_hashes(text or "")
            present = np.unique(hashes[table[hashes] != 0])
            return float(1 / (1 + np.exp(-np.clip(table[present].sum(dtype=np.float64) + self.intercept, -40, 40))))

        return score


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the classifier on a bounded sample (text, label 0 or 1).

    Without rows of both labels every text scores the share of toxic rows (0 without rows).
    """
    sample = sample.select("text", "label").persist()
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    clean_rows, toxic_rows = sizes.get(0, 0), sizes.get(1, 0)
    counts = (
        sample.mapInArrow(count_ngrams, "ngram bigint, clean int, toxic int")
        .groupBy("ngram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("ratio", F.log((F.col("toxic") + 1) / (toxic_rows + 2)) - F.log((F.col("clean") + 1) / (clean_rows + 2)))
        .where((F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS) & (F.abs("ratio") >= LEAST_RATIO))
        .select("ngram", "ratio").toPandas().sort_values("ngram")
    )
    if not clean_rows or not toxic_rows or counts.empty:
        sample.unpersist()
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 40.0 if toxic_rows > clean_rows else -40.0)
    ngrams, ratios = counts["ngram"].to_numpy(), counts["ratio"].to_numpy()

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << HASH_BITS, -1, dtype=np.int32)
        place[ngrams] = np.arange(len(ngrams))
        for batch in batches:
            found = [np.unique(place[ngram_hashes(text.as_py())]) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array([f[f >= 0].tobytes() for f in found], pa.binary())], names=["label", "features"])

    rows = sample.mapInArrow(present, "label int, features binary").toPandas()
    sample.unpersist()
    # Rows arrive in no fixed order; sorting them keeps the sums, and so the scores, the same on every run.
    rows["features"] = [bytes(f) for f in rows["features"]]
    rows = rows.sort_values(["label", "features"])
    features = [np.frombuffer(f, np.int32) for f in rows["features"]]
    weights, intercept = fit_logistic(features, ratios, rows["label"].to_numpy(dtype=float))
    return ToxicityModel(ngrams, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts (doc_id, text) from 0 to 1, higher for more likely toxic. NULL counts as empty."""

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in parts:
            yield pd.Series([score(text) for text in texts], dtype="float64")

    return documents.select("doc_id", toxicity(F.col("text")).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    sample = training_sample(documents, read_table(spark, folder, "labels"), "toxic", TRAINING_ROWS)
    scored = score_toxicity(documents, train_toxicity(sample))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
