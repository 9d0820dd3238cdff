"""The Elias-Fano trie and the language model built on it."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import scoring
from churnscope.llm.trie import Children, EliasFano, Trie
from tests.llm.conftest import WORDS, prose


@pytest.mark.parametrize("top", [1, 50, 10_000, 1 << 40])
def test_elias_fano_round_trip(top):
    values = np.sort(np.random.default_rng(top).integers(0, top, 3000))
    sequence = EliasFano.of(values)
    assert np.array_equal(sequence.take(np.arange(len(values))), values)
    wanted = np.random.default_rng(0).integers(0, top + 2, 500)
    places, equal = sequence.successor(wanted)
    assert np.array_equal(places, np.searchsorted(values, wanted)) and np.array_equal(equal, np.isin(wanted, values))


def test_children_are_found_in_their_own_range():
    draw = np.random.default_rng(3)
    pairs = np.unique(np.stack([draw.integers(0, 40, 500) * 2, draw.integers(0, 300, 500)]), axis=1)
    children = Children.of(pairs[0], pairs[1], 90)
    assert np.array_equal(children.find(pairs[0], pairs[1]), np.arange(pairs.shape[1]))
    assert (children.find(pairs[0] + 1, pairs[1]) == -1).all()
    known = set(map(tuple, pairs.T.tolist()))
    a, b = draw.integers(-1, 90, 900), draw.integers(-1, 310, 900)
    assert [(x, y) in known for x, y in zip(a.tolist(), b.tolist(), strict=True)] == (children.find(a, b) >= 0).tolist()


def test_trie_equals_counts_in_dictionaries():
    draw = np.random.default_rng(5)
    lengths = draw.integers(1, 30, 300)
    tokens = (draw.integers(0, 30, lengths.sum()) ** 2 // 30 + 7).astype(np.uint64)
    keys = scoring.ngram_keys(tokens, lengths)
    held = np.repeat(draw.random(300) < 0.3, lengths)
    distinct, counts = scoring.block_counts(keys, held)
    trie = Trie.mapped(Trie.of(distinct[counts > 0], counts[counts > 0]).to_bytes())
    grams, start = [], 0
    for length in lengths.tolist():
        own = ["", "start", *tokens[start : start + length].tolist()]
        grams += [tuple(tuple(own[i - n : i]) for n in (1, 2, 3)) for i in range(3, len(own) + 1)]
        start += length
    known = Counter(gram for token, out in zip(grams, held, strict=True) if not out for gram in token)
    assert trie.counts(keys.ravel()).reshape(3, -1).T.tolist() == [[known[gram] for gram in token] for token in grams]
    assert not trie.counts(distinct + np.uint64(1))[~np.isin(distinct + np.uint64(1), distinct)].any()


@pytest.mark.parametrize("text", ["", " a", "Some  WORDS\tand\nmore é\x0c", "word " * 50_000 + "x" * 5000])
def test_equal_words_have_equal_hashes(text, monkeypatch):
    words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    hashes = scoring.word_hashes(text.encode())
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == len(set(words))
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 1000)
    assert np.array_equal(scoring.word_hashes(text.encode()), hashes)


def ordered(seed: int, words: int) -> str:
    """Invented text in which one word often calls for a certain next one."""
    draw, found = random.Random(seed), ["stone"]
    while len(found) < words:
        at = WORDS.index(found[-1])
        found.append(WORDS[(at * 7 + 3) % len(WORDS)] if draw.random() < 0.6 else draw.choice(WORDS))
    return " ".join(found)


def grams(tokens: list, size: int) -> list[tuple]:
    padded = ["<", "<", *tokens]
    return [tuple(padded[i - size : i]) for i in range(3, len(padded) + 1)]


def model_score(own: list, counts: list[Counter], starts: int) -> float:
    """The score of one text by the counts of words, pairs and triples in ``starts`` training texts."""
    words, pairs, triples = counts
    total, distinct, result = sum(words.values()), len(words), 0.0
    for a, b, c in grams(own, 3):
        chance = (words[c,] - 0.75) / total if words[c,] else 0.75 * distinct / total
        chance = (pairs[b, c] + 365 * chance) / ((starts if b == "<" else words[b,]) + 365)
        chance = (triples[a, b, c] + 7 * chance) / ((starts if b == "<" else pairs[a, b]) + 7)
        result += log10(chance)
    return result


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TASK_BYTES", 30_000)
    monkeypatch.setattr(scoring, "TEXT_BYTES", 10_000)
    texts = [ordered(i, 20 + i) for i in range(200)] + [None, "", "UNSEEN words Here", prose(3, 23)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a b")], "doc_id long, text string").repartition(3)
    rows = scoring.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == len(texts) + 1
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    train = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total, distinct = sum(train.values()), len(train)
    trained = [t for i, t in enumerate(tokens) if i % 5]
    counts = [Counter(g for t in trained for g in grams(t, n)) for n in (1, 2, 3)]
    for r in rows:
        if r["doc_id"] is None:
            assert r["held_out"] and r["n_tokens"] == 3
            continue
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in train for w in own), total)
        assert r["held_out"] == (r["doc_id"] % 5 == 0)
        base = sum(log10((train[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert r["base_score"] == pytest.approx(base, abs=1e-6)
        assert r["score"] < 0
        assert r["score"] == pytest.approx(model_score(own, counts, len(trained)), abs=1e-6)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_scores_do_not_depend_on_the_split(spark, monkeypatch):
    texts = ["the " * 50 + ordered(i, 40) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = []
    for size, partitions in ((1 << 22, 1), (4000, 5)):
        monkeypatch.setattr(scoring, "TASK_BYTES", size)
        monkeypatch.setattr(scoring, "TEXT_BYTES", size)
        rows = scoring.score_texts(docs.repartition(partitions), F.col("doc_id") % 5 == 0)
        found.append(sorted(map(tuple, rows.collect())))
    assert found[0] == found[1]


def test_more_training_texts_improve_held_out_scores(spark):
    texts = [ordered(i, 60) for i in range(900)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    scores = []
    for size in (100, 300, 900):
        found = scoring.score_texts(docs.where(F.col("doc_id") < size), F.col("doc_id") < 50)
        scores.append(found.where("held_out").agg(F.sum("score")).first()[0])
    assert scores == sorted(scores) and scores[0] < scores[-1]


def test_no_training_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = scoring.score_texts(docs, F.lit(True)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0)
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
