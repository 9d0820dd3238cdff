"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from churnscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: int = 2) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(w, word)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, len(near[word]), forms[word] and counts[forms[word]])
    return found


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_variants_match_all_pairs(spark, broadcast_bytes):
    draw = random.Random(1)
    words = {"".join(draw.choice("abéÿ") for _ in range(draw.randint(3, 6))) for _ in range(250)}
    words |= {"x" * 45, "x" * 44, "x" * 43, "x" * 42 + "y", "aaaaa", "aaaa", "lonely-ish", "z" * 3000, "z" * 2999 + "a"}
    counts = {word: draw.choice([3, 3, 6, 12, 13, 50, 100]) for word in sorted(words)}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_variants(vocabulary, broadcast_bytes=broadcast_bytes).collect()
    assert len(found) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_variants(counts)


def test_long_chains_end_at_their_root(spark):
    chain = ["a" * i + "b" * (20 - i) for i in range(20)]
    vocabulary = spark.createDataFrame([(word, 3 * 2**i) for i, word in enumerate(chain)], "word string, n long")
    found = spelling.spelling_variants(vocabulary).collect()
    assert {r["root"] for r in found} == {chain[-1]}


def test_words_of_odd_texts(spark, documents):
    docs = documents([None, "", "1 2", "Straße École ÉCOLE naïve-x", "hello HELLO hello", "Hello ünï ünï ünï"])
    counts = spelling.word_counts(spelling.word_runs(docs), shortest=3, fewest=1).collect()
    assert {r["word"]: r["n"] for r in counts} == {"straße": 1, "École": 2, "naïve": 1, "hello": 4, "ünï": 3}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
