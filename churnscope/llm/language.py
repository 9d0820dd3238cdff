"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams; a linear
softmax on top gives the language. Both are trained together by stochastic
gradient descent. Texts that the training did not see then calibrate two
things: the probabilities, so that a text is rejected when its best language
is more likely wrong than right, and how much of a text must be n-grams that
the training met, so that unknown languages and scripts are rejected too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import slices
from churnscope.llm.ngrams import hashed_ngrams

SIZES = range(2, 5)
BUCKET_BITS = 17
DIMENSIONS = 16
EPOCHS = 3
RATE = 0.3
# Labelled texts drawn for each language, about; the model sees no others.
TEXTS_PER_LANGUAGE = 700
CALIBRATION_SHARE = 0.2
LEAST_SCORE = 0.5
# Texts pass with this part of the familiar share of the strangest held text.
FAMILIAR_MARGIN = 0.6
UNDETERMINED = "und"

LETTER = regex.compile(r"\p{L}")
# ASCII that is not a letter becomes a space, so that markup says nothing.
PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> Iterator[np.ndarray]:
    return hashed_ngrams(b" " + text.lower().encode().translate(PLAIN) + b" ", SIZES, BUCKET_BITS)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of ``text`` and the share of its n-grams in each."""
    counts = np.bincount(np.concatenate(list(subwords(text))))
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets] / counts.sum()


@dataclass
class LanguageModel:
    """``table`` holds each n-gram bucket's logits, its embedding times the softmax
    weights, and in a last column whether the training met it."""

    languages: list[str]
    table: np.ndarray
    least_familiar: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its probability and the familiar share of the text."""
        if not text or not LETTER.search(text) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        total, count = np.zeros(self.table.shape[1]), 0
        for part in subwords(text):
            total += self.table.take(part, axis=0).sum(axis=0, dtype=np.float64)
            count += len(part)
        scores = softmax(total[:-1] / count)
        best = int(scores.argmax())
        return self.languages[best], float(scores[best]), float(total[-1] / count)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit the embeddings and the softmax, then calibrate on the texts left out."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 1)))
    rows = [(*features(text), languages.index(label)) for text, label in zip(texts, labels, strict=True)]
    random = np.random.default_rng(seed)
    random.shuffle(rows)
    held = int(len(rows) * CALIBRATION_SHARE)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    steps, step = EPOCHS * (len(rows) - held), 0
    for _ in range(EPOCHS):
        for at in random.permutation(np.arange(held, len(rows))):
            buckets, shares, label = rows[at]
            rate = RATE * (1 - step / steps)
            hidden = shares @ embeddings[buckets]
            error = softmax(hidden @ weights)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(hidden, error)
            embeddings[buckets] -= rate * len(buckets) * np.outer(shares, back)
            step += 1
    table = embeddings @ weights
    seen = np.zeros(len(table), bool)
    for buckets, _, _ in rows[held:]:
        seen[buckets] = True
    table[~seen] = 0
    table *= calibration(rows[:held], table)
    familiar = min((shares @ seen[buckets] for buckets, shares, _ in rows[:held]), default=0.0)
    return LanguageModel(languages, np.column_stack([table, seen]).astype(np.float32), FAMILIAR_MARGIN * familiar)


def calibration(rows: list, table: np.ndarray) -> float:
    """The factor on the logits under which the right languages are likeliest."""
    if not rows:
        return 1.0
    logits = np.array([shares @ table[buckets] for buckets, shares, _ in rows])
    right = np.array([label for *_, label in rows])
    factors = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(logits * f)[np.arange(len(right)), right] + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(losses))])


def labelled_sample(docs: DataFrame, usable: Column, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """``text`` and ``lang`` of about ``per_language`` usable rows of each language.

    Rows are drawn by a hash of ``doc_id``, so the sample repeats.
    """
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(1)), 11) / F.lit(float(1 << 53))
    drawn = F.lit(False)
    for lang, count in counts.items():
        drawn = drawn | ((F.col("lang") == lang) & (uniform < min(1.0, per_language / count)))
    return rows.where(drawn).select("text", "lang")


def fit(docs: DataFrame, usable: Column) -> LanguageModel:
    """Train on a bounded sample of the labelled rows where ``usable`` holds."""
    rows = [r for r in labelled_sample(docs, usable).collect() if LETTER.search(r["text"])]
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` of every whole text.

    ``score`` is the calibrated probability of ``lang_pred``. A text that is
    NULL or has no letter is ``und`` with score 0. Those are rejected, and so
    are texts scored below ``least`` and texts in unfamiliar writing.
    """

    def bad(lang: str, score: float, familiar: float) -> bool:
        return lang == UNDETERMINED or score < least or familiar < model.least_familiar

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [model.predict(text.as_py()) for text in part.column("text")]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column("doc_id"),
                    "lang_pred": pa.array([lang for lang, *_ in found], pa.string()),
                    "score": pa.array([score for _, score, _ in found], pa.float64()),
                    "rejected": pa.array([bad(*row) for row in found], pa.bool_()),
                }
            )

    schema = "doc_id long, lang_pred string, score double, rejected boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
