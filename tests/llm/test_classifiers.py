"""Language identification and quality scores on held-out texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from churnscope.llm import language, ngrams, quality

SYLLABLES = {"en": "the ing and wh ou st er tion", "fr": "eau oi ére qu ais ent où le", "de": "ung sch ein ich keit über der zu"}


def invented(lang: str, seed: int, words: int = 40) -> str:
    """Made-up words from a language's syllables."""
    draw, parts = random.Random(f"{lang}{seed}"), SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_ngrams_are_the_same_across_blocks(monkeypatch):
    text = invented("fr", 1, 300).encode()
    whole = np.sort(np.concatenate(list(ngrams.hashed_ngrams(text, range(1, 4), 16))))
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 37)
    assert np.array_equal(whole, np.sort(np.concatenate(list(ngrams.hashed_ngrams(text, range(1, 4), 16)))))
    assert len(whole) == sum(len(text) - n for n in range(3))


def test_languages_of_unseen_texts(spark):
    rows = [(i, invented(lang, i), lang) for i, lang in enumerate(list(SYLLABLES) * 120)]
    odd = [(900, None, "en"), (901, "", None), (902, "12 + 3 = 15!", "fr"), (903, "Привет мир, как твои дела сегодня", None), (904, "a", None), (905, "½ ² ٣", "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = language.fit(docs, F.col("doc_id") % 4 != 0)
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    held = [(i, lang) for i, _, lang in rows if i % 4 == 0]
    assert np.mean([found[i]["lang_pred"] == lang for i, lang in held]) > 0.98
    assert not any(found[i]["rejected"] for i, _, _ in rows)
    for i in (900, 901, 902, 905):
        assert (found[i]["lang_pred"], found[i]["score"], found[i]["rejected"]) == ("und", 0.0, True)
    assert found[903]["rejected"] and found[903]["lang_pred"] in SYLLABLES
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    row = language.identify(docs, language.fit(docs, F.lit(True))).first()
    assert (row["lang_pred"], row["rejected"]) == ("und", True)
    assert language.identify(docs.limit(0), language.train([], [])).count() == 0


def test_quality_of_unseen_texts(spark):
    # Bad texts are made up: symbols behind each word, or one word over and over.
    texts = {}
    for i in range(400):
        good = invented("en", i)
        texts[i] = (good, 1) if i % 4 else (good.replace(" ", "$$ ") if i % 8 else "Stop " * 50 + good, 0)
    docs = spark.createDataFrame([(i, t, 1.0) for i, (t, _) in texts.items()] + [(999, None, 1.0), (998, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*((i, q) for i, (_, q) in texts.items()), (None, 1), (999, None), (5000, 0)], "doc_id long, quality int")
    model = quality.fit(docs, labels, F.col("doc_id") % 3 != 1)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    held = [i for i in texts if i % 3 == 1]
    assert np.mean([(scores[i] >= 0.5) == texts[i][1] for i in held]) > 0.97


def test_one_class_or_none():
    one = quality.train([np.array([1, 2], np.int32)] * 3, np.ones(3, bool))
    assert one.score(np.array([1], np.int32)) > 0.5
    assert quality.train([], np.zeros(0, bool)).score(np.zeros(0, np.int32)) == 0.5


def test_dual_fit_separates():
    draw = np.random.default_rng(1)
    rows = [np.unique(draw.integers(0, 50, 8) + 50 * (i % 2)).astype(np.int32) for i in range(60)]
    good = np.arange(60) % 2 == 1
    weights = quality.hinge_fit(rows, good, quality.count_ratios(rows, good), draw)
    assert all((weights[r].sum() > 0) == g for r, g in zip(rows, good, strict=True))
