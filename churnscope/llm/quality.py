"""Document quality from naive Bayes support vectors.

The features say which byte n-grams a text contains, and how often a word
follows itself, which no short n-gram shows. Each is scaled by the
log ratio of its counts in the two classes, and a linear model with hinge
loss is fitted on the scaled features by dual coordinate descent. A logistic
curve on texts the fit did not see turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import slices, text_bytes
from churnscope.llm.ngrams import hashed_ngrams

SIZES = range(1, 4)
BUCKET_BITS = 18
# One more bucket for each power of two of doubled words.
FEATURES = (1 << BUCKET_BITS) + 40
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 15
# Labelled texts drawn for each class, about; the model sees no others.
TEXTS_PER_CLASS = 2500
CALIBRATION_SHARE = 0.2


def present(text: bytes, seen: np.ndarray) -> np.ndarray:
    """The features that ``text`` has. ``seen`` is an all-False array to work in."""
    words = text.split()
    doubled = sum(map(eq, words, words[1:]))
    seen[(1 << BUCKET_BITS) + doubled.bit_length()] = True
    for part in hashed_ngrams(text, SIZES, BUCKET_BITS):
        seen[part] = True
    buckets = np.flatnonzero(seen)
    seen[buckets] = False
    return buckets.astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, buckets: np.ndarray) -> float:
        return float(self.weights[buckets].sum() / np.sqrt(max(1, len(buckets))))

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(buckets) + self.shift, -30, 30))))


def count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share among good and among bad texts."""
    counts = np.full((2, FEATURES), SMOOTHING)
    for buckets, label in zip(rows, good.astype(int), strict=True):
        counts[label, buckets] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def hinge_fit(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Weights of the raw indicators, by dual coordinate descent."""
    signs = np.where(good, 1.0, -1.0)
    # The rarer class costs more, so that both weigh the same in the sum.
    most = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    scaled = [ratios[buckets] / np.sqrt(max(1, len(buckets))) for buckets in rows]
    norms = np.array([values @ values for values in scaled]) + 1e-12
    weights, duals = np.zeros(len(ratios)), np.zeros(len(rows))
    for _ in range(EPOCHS):
        for at in random.permutation(len(rows)):
            gap = signs[at] * (weights[rows[at]] @ scaled[at]) - 1
            dual = min(max(duals[at] - gap / norms[at], 0.0), most[at])
            if dual != duals[at]:
                weights[rows[at]] += (dual - duals[at]) * signs[at] * scaled[at]
                duals[at] = dual
    return weights * ratios


def platt(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton steps."""
    # Softened targets keep the slope finite when the classes separate fully.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    points = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        bend = (points * (chance * (1 - chance))[:, None]).T @ points + 1e-6 * np.eye(2)
        curve -= np.linalg.solve(bend, points.T @ (chance - target))
    return float(curve[0]), float(curve[1])


def train(rows: list[np.ndarray], good: np.ndarray, seed: int = 1) -> QualityModel:
    """Fit on ``present`` buckets and labels. With one class only, its share is all there is to say."""
    if len(rows) == 0 or good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(FEATURES), shift=float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    held = order[: int(len(rows) * CALIBRATION_SHARE)]
    fitted = order[len(held) :]
    if not 0 < good[fitted].sum() < len(fitted) or not 0 < good[held].sum() < len(held):
        held = fitted = order
    part = [rows[i] for i in fitted]
    model = QualityModel(hinge_fit(part, good[fitted], count_ratios(part, good[fitted]), random))
    model.slope, model.shift = platt(np.array([model.margin(rows[i]) for i in held]), good[held])
    return model


def fit(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = TEXTS_PER_CLASS) -> QualityModel:
    """Train on a bounded sample of the rows of ``labels`` where ``usable`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is no label).
    """
    known = labels.where(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(1)), 11) / F.lit(float(1 << 53))
    drawn = F.lit(False)
    for row in known.groupBy("quality").count().collect():
        drawn = drawn | ((F.col("quality") == row["quality"]) & (uniform < min(1.0, per_class / row["count"])))
    # About 2 * per_class rows of two numbers: small enough for every executor.
    texts = docs.select("doc_id", text_bytes()).join(F.broadcast(known.where(drawn)), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, bool)
        for part in slices(batches):
            rows = [present(text, seen).tobytes() for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(rows, pa.binary())], ["quality", "buckets"])

    rows = texts.select(F.col("quality").cast("int"), "text").mapInArrow(run, "quality int, buckets binary").collect()
    return train([np.frombuffer(r["buckets"], np.int32) for r in rows], np.array([r["quality"] == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every whole text.

    NULL and empty texts are scored too, as texts without any n-gram.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES, bool)
        for part in slices(batches):
            scores = [model.score(present(text, seen)) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(run, "doc_id long, score double")
