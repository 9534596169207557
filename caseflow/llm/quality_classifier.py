"""Quality classifier from trusted positives and unlabelled text only.

A logistic model is fitted to the non-negative unbiased risk of positive-unlabelled learning: the
loss of unlabelled text as negatives, less what the positives hidden in it contribute, and never
below zero. The share of positives in the unlabelled text is estimated first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.words import PIECE, WINDOW, map_texts, text_bytes, window_hashes, word_hashes

PAIRS = 512  # hashed pairs of neighbouring bytes
POSITIVES = UNLABELLED = 8000  # rows sampled for fitting, about
STEPS, RATE, SHRINKAGE = 600, 0.05, 1e-4


def _byte_kinds() -> np.ndarray:
    """Letters by kind, other ASCII bytes each by itself: style counts, not vocabulary."""
    kinds = np.arange(256, dtype=np.int64)
    kinds[48:58], kinds[65:91], kinds[97:123], kinds[128:] = 48, 65, 97, 128
    return kinds


KINDS = _byte_kinds()


def features(column: pa.Array) -> np.ndarray:
    """Square roots of the shares of byte pairs in each text, and two shares of repetition.

    These are the words equal to the one before them, and the five-word windows seen before.
    """
    data, bounds = text_bytes(column)
    out = np.zeros((len(bounds) - 1, PAIRS), np.float32)
    for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        for low in range(first, last, PIECE):
            kinds = KINDS[data[low : min(low + PIECE + 1, last)]]
            out[i] += np.bincount((kinds[:-1] * 257 + kinds[1:]) % 509, minlength=PAIRS)
    out = np.sqrt(out / np.maximum(1, out.sum(axis=1, keepdims=True)))
    words, bounds = word_hashes(column)
    for i, (first, last) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own = words[first:last]
        windows = window_hashes(own, WINDOW)
        out[i, -2] = (own[1:] == own[:-1]).sum() / max(1, len(own))
        out[i, -1] = 1 - len(np.unique(windows)) / max(1, len(windows)) if len(windows) else 0
    return out


@dataclass
class Model:
    """Weights of the features, the offset, and the estimated share of positives."""

    weights: np.ndarray
    offset: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.offset, -30, 30)))


def _descend(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> Model:
    """Minimise the risk with Adam. Without a prior, simply tell both samples apart."""
    rows = np.concatenate((positive, unlabelled)).astype(np.float64)
    known = len(positive)
    theta, first, second = np.zeros(rows.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(rows @ theta[:-1] + theta[-1], -30, 30)))
        # Slope of each row's loss: p - 1 as a positive, p as a negative.
        share = 1.0 if prior is None else prior
        slope = np.concatenate((share * (p[:known] - 1) / known, p[known:] / len(unlabelled)))
        if prior is not None:
            loss = -np.log1p(-np.minimum(p, 1 - 1e-12))
            if loss[known:].mean() >= prior * loss[:known].mean():
                slope[:known] -= prior * p[:known] / known
            else:  # the risk of the negatives fell below zero: step back from it
                slope = np.concatenate((prior * p[:known] / known, -p[known:] / len(unlabelled)))
        gradient = np.append(rows.T @ slope + SHRINKAGE * theta[:-1], slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Model(theta[:-1].astype(np.float32), float(theta[-1]), share)


def shares_above(documents: DataFrame, model: Model, cuts: np.ndarray) -> np.ndarray:
    """Share of all `documents` (text) that score at least as high as each of the rising `cuts`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            totals += np.bincount(np.searchsorted(cuts, model.score(features(batch["text"])), "right"), minlength=len(totals))
        yield pa.record_batch([np.arange(len(totals)), totals], ["passed", "n"])

    counted = map_texts(documents.select("text"), run, "passed long, n long").groupBy("passed").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(cuts) + 1)
    totals[counted["passed"]] = counted["n"]
    return totals[::-1].cumsum()[::-1][1:] / max(1, totals.sum())


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, documents: DataFrame) -> float:
    """Share of positives in all unlabelled `documents`, of which `unlabelled` is a sample.

    A model that tells the samples apart scores rows by how typical of positives they are. Above
    any threshold, the unlabelled rows hold at least that share of the positives there; the
    smallest ratio over thresholds, kept to those with enough positives, is the estimate.
    """
    half = len(positive) // 2
    model = _descend(positive[:half], unlabelled, None)
    held = np.sort(model.score(positive[half:]))
    cuts = np.quantile(held, np.linspace(0, 0.7, 36))
    above = 1 - np.searchsorted(held, cuts) / len(held)
    return float(np.clip((shares_above(documents, model, cuts) / above).min(), 0.05, 0.95))


def sampled(texts: DataFrame, trusted: DataFrame, seed: int) -> DataFrame:
    """(text, trusted, unlabelled): about POSITIVES rows of `trusted` ids and UNLABELLED of all rows.

    Rows are drawn by a hash of id and text, so copies of a text keep their share. Only hashes are
    joined with the ids; the drawn ones, whose number is bounded, then meet the texts.
    """
    code = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = texts.select("doc_id", code.alias("code")).join(trusted.select("doc_id", F.lit(True).alias("trusted")).distinct(), "doc_id", "left")
    known, all_rows = rows.agg(F.count("trusted"), F.count("*")).first()
    share = F.col("code") / 2.0**64 + 0.5
    drawn = rows.select(
        "code", (F.col("trusted").isNotNull() & (share < POSITIVES / max(1, known))).alias("trusted"), (share < UNLABELLED / max(1, all_rows)).alias("unlabelled")
    )
    drawn = drawn.where("trusted or unlabelled").distinct()
    return texts.withColumn("code", code).join(F.broadcast(drawn), "code").select("text", "trusted", "unlabelled")


def fit(documents: DataFrame, trusted: DataFrame, seed: int = 0) -> Model:
    """Fit on `documents` (doc_id, text), of which those in `trusted` (doc_id) are positives; all rows are unlabelled text.

    About POSITIVES and UNLABELLED rows reach the driver, as feature vectors; the share of positives
    is estimated over all rows. Null texts are left out. Without two positives every text scores
    one half.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.array([row.tobytes() for row in features(batch["text"])], pa.binary())
            yield pa.record_batch([vectors, batch["trusted"], batch["unlabelled"]], ["features", "trusted", "unlabelled"])

    texts = documents.where("text is not null").select("doc_id", "text")
    rows = map_texts(sampled(texts, trusted, seed), run, "features binary, trusted boolean, unlabelled boolean").toPandas()
    vectors = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, PAIRS)
    samples = [vectors[rows[name].to_numpy(bool)] for name in ("trusted", "unlabelled")]
    if len(samples[0]) < 2:
        return Model(np.zeros(PAIRS, np.float32), 0.0, 0.5)
    return _descend(*samples, estimate_prior(*samples, texts))


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of `documents` (doc_id, text); null and empty texts score too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], model.score(features(batch["text"])).astype(np.float64)], ["doc_id", "score"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")
