"""Quality classifier: a linear support vector machine on naive Bayes features.

A text is described by which runs of two to four bytes it contains, and by how often a pair of words
is the same word twice. Each indicator is scaled by the
log ratio of its smoothed shares among good and bad texts, and dual coordinate descent fits a linear
hinge-loss model on the scaled, length-normalised vectors. The margin is turned into a probability.

The model is fitted on a bounded sample of labelled texts and applied to all texts in parallel.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 18
RUNS = (2, 3, 4)
SAMPLE_PER_CLASS = 1500
THRESHOLD = 0.3
SMOOTHING = 1.0
COST = 1.0
PASSES = 12
PART_BYTES = 1 << 20
#: Shares of repeated pairs; the highest bins mark the ones that a text reaches.
PAIR_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)
_SPACE = re.compile(rb"\s")


def _word_pairs(data: bytes) -> tuple[int, int]:
    """Number of pairs of neighbouring words, and of those that are the same word twice.

    Long texts are split part by part, between words; the last word of a part also opens the next.
    """
    pairs = doubled = start = 0
    words: list[bytes] = []
    while start < len(data):
        space = _SPACE.search(data, start + PART_BYTES)
        end = space.start() if space else len(data)
        words = words[-1:] + data[start:end].split()
        pairs += max(len(words) - 1, 0)
        doubled += sum(map(eq, words, words[1:]))
        start = end
    return pairs, doubled


def indicators(text: str | None, seen: np.ndarray) -> np.ndarray:
    """Sorted bins of what the whole text contains. ``seen`` is an all-false work array."""
    data = (text or "").encode()
    pairs, doubled = _word_pairs(data)
    for start in range(0, len(data), PART_BYTES):
        part = np.frombuffer(data[start : start + PART_BYTES + max(RUNS) - 1], np.uint8).astype(np.uint32)
        for run in RUNS:
            if len(part) >= run:
                code = np.full(len(part) - run + 1, run, np.uint32)
                for k in range(run):
                    code = code * np.uint32(0x01000193) ^ part[k : len(part) - run + 1 + k]
                seen[(code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18)] = True
    for i, share in enumerate(PAIR_SHARES):
        if doubled and doubled >= share * pairs:
            seen[BINS - 1 - i] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


@dataclass
class QualityModel:
    """Weights of the scaled indicators, the scales, and the line from margin to log-odds."""

    weights: np.ndarray
    scales: np.ndarray
    slope: float
    intercept: float

    def margin(self, found: np.ndarray) -> float:
        scale = self.scales[found]
        norm = math.sqrt(float(scale @ scale))
        return float(self.weights[found] @ scale) / norm + float(self.weights[-1]) if norm else float(self.weights[-1])

    def score(self, found: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * self.margin(found) + self.intercept))))


def count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's smoothed share among good and among bad texts; the last entry is the bias."""
    shares = []
    for wanted in (True, False):
        chosen = [t for t, g in zip(texts, good) if g == wanted]
        counts = SMOOTHING + np.bincount(np.concatenate([*chosen, np.empty(0, np.int64)]), minlength=BINS)
        shares.append(counts / counts.sum())
    return np.append(np.log(shares[0] / shares[1]), 0.0)


def dual_descent(vectors: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int) -> np.ndarray:
    """Linear hinge-loss weights by coordinate descent on the dual, one text after another in random order."""
    weights, alphas = np.zeros(size), np.zeros(len(vectors))
    norms = [float(v @ v) for _, v in vectors]
    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in rng.permutation(len(vectors)):
            places, values = vectors[i]
            slack = signs[i] * float(weights[places] @ values) - 1
            alpha = min(max(alphas[i] - slack / norms[i], 0.0), COST)
            if alpha != alphas[i]:
                weights[places] += (alpha - alphas[i]) * signs[i] * values
                alphas[i] = alpha
    return weights


def _line(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic fit by Newton's method, lightly held towards slope 1."""
    x, b = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        gradient = x.T @ (weight * (good - p)) - 0.01 * (b - [1.0, 0.0])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
        b = b + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def fit_model(texts: list[np.ndarray], good: np.ndarray, share_good: float) -> QualityModel:
    """Fit on the indicators of sampled texts. A fifth of them set the probabilities only.

    ``share_good`` is the share of good texts among all labelled ones, which the sample doesn't show.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(BINS + 1), np.zeros(BINS + 1), 1.0, 5.0 if len(good) == 0 or good.all() else -5.0)
    spare = np.arange(len(texts)) % 5 == 4
    if len(set(good[spare])) < 2 or len(set(good[~spare])) < 2:
        spare[:] = False
    fitted = [t for t, s in zip(texts, spare) if not s]
    scales = count_ratios(fitted, good[~spare])
    vectors = []
    for found in fitted:
        values = scales[found]
        norm = math.sqrt(float(values @ values)) or 1.0
        vectors.append((np.append(found, np.int32(BINS)), np.append(values / norm, 1.0)))
    model = QualityModel(dual_descent(vectors, np.where(good[~spare], 1, -1), BINS + 1), scales, 1.0, 0.0)
    judged = spare if spare.any() else ~spare
    margins = np.array([model.margin(t) for t, j in zip(texts, judged) if j])
    truth = good[judged].astype(float)
    weight = np.where(truth > 0, share_good / truth.mean(), (1 - share_good) / (1 - truth.mean()))
    model.slope, model.intercept = _line(margins, truth, weight)
    return model


def _described(batches):
    seen = np.zeros(BINS, bool)
    for batch in batches:
        found = [indicators(t, seen).astype(np.uint32).tobytes() for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["quality"], pa.array(found, "binary")], ["quality", "found"])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the classifier on at most ``sample_per_class`` texts of each label, chosen by a hash of doc_id.

    ``labels`` holds (doc_id, quality) with 1 for good and 0 for bad; rows with other labels are ignored.
    Repeated labels count once, and rows that repeat a doc_id are one text of the sample, however many there are.
    """
    known = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    counts = {r.quality: r["count"] for r in known.where("quality in (0, 1)").groupBy("quality").count().collect()}
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
        chosen = part if chosen is None else chosen.union(part)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = labelled.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    rows = sample.mapInArrow(_described, "quality int, found binary").collect()
    texts = sorted((r.found, r.quality) for r in rows)
    np.random.default_rng(1).shuffle(texts)
    found = [np.frombuffer(t[0], np.int32) for t in texts]
    good = np.array([int(t[1]) == 1 for t in texts], bool)
    return fit_model(found, good, counts.get(1, 0) / max(sum(counts.values()), 1))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``threshold`` on) to every row.

    Only ``text`` is read; a null text scores like an empty one. Repeated rows get equal scores, and an
    empty table gives an empty result. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        seen = np.zeros(BINS, bool)
        return texts.map(lambda t: shared.value.score(indicators(t, seen)))

    return docs.withColumn("score", score(F.coalesce("text", F.lit("")))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def judge_documents(docs: DataFrame, labels: DataFrame, held_out: Column, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Learn from the labels that are not ``held_out`` (an expression on doc_id) and score all documents.

    Returns one row for each input row: doc_id, held_out, score and predicted. Without labels of both
    kinds, all texts score alike.
    """
    model = train_quality_model(docs, labels.where(~F.coalesce(held_out, F.lit(False))), sample_per_class)
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    return score_quality(rows, model).drop("text")
