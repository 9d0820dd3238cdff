"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from churnscope.llm import phrases


def plain_collocations(rows, fewest, longest=5):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, longest + 1):
                    if i + size <= len(words):
                        counts[lang, tuple(words[i : i + size])] += 1
    found = set()
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < fewest:
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        longer = (
            n
            for (other, words), n in counts.items()
            if other == lang and len(words) > len(phrase) and any(words[i : i + len(phrase)] == phrase for i in range(len(words)))
        )
        if not any(n >= a for n in longer):
            found.add((lang, " ".join(phrase), a, totals[lang], score, left, right))
    return found


@pytest.mark.parametrize("fewest", [2, 6])
def test_collocations_match_plain_counts(spark, monkeypatch, fewest):
    draw = random.Random(4)
    words = ["A", "b", "ça", "b\x01", "\x00", "dd"]
    rows = [(" ".join(draw.choice(words) + draw.choice(["", "", "", ".", "\n", "\t"]) for _ in range(draw.randrange(25))), lang) for lang in ("en", "de", None) for _ in range(25)]
    rows += [(None, "en"), ("", "fr"), (" . ", "fr"), ("one two three four five six. " * 7, "fr"), ("a a a a a a a a", "en")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = phrases.collocations(docs, fewest=fewest).collect()
    columns = ("lang", "phrase", "n", "total", "score", "left_n", "right_n")
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r[c] for c in columns) for r in found} == plain_collocations(rows, fewest)


def test_scores_beyond_64_bits_are_exact():
    count = 10**17 + 1
    assert phrases.weakest_cut(count, 10**19, [count], [count + 1]) == (1000 * count * 10**19 // (count * (count + 1)), count, count + 1)
    # Equal scores after rounding: the first cut counts.
    assert phrases.weakest_cut(100, 1000, [200, 100], [200, 100]) == (5000, 200, 100)


def test_leading_rows_are_ranked_whole(spark):
    rows = spark.createDataFrame([(lang, n) for lang in "ab" for n in range(300)], "lang string, n long")
    found = phrases.leading(rows, "lang", [rows["n"].desc()], first_rows=7).collect()
    assert sorted((r["lang"], r["rank"], r["n"]) for r in found) == [(lang, i + 1, 299 - i) for lang in "ab" for i in range(7)]


def test_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("a b", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
