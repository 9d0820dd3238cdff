"""Benchmark passages in documents, against a plain word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import leaks
from tests.llm.conftest import WORDS, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_leaks(text, items, width=10):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(width, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


ITEMS = [
    (9, prose(1, 40)),
    (10, prose(2, 10)),
    (11, prose(3, 9)),
    (12, "Élan, vital!"),
    (13, ""),
    (14, None),
    (None, prose(1, 40)),
    (15, prose(1, 40)),  # the same text under another id
    (9, prose(4, 12)),  # another text under the same id
    (16, "word " * 12),
]
TEXTS = [
    None,
    "",
    " .,; ",
    prose(1, 40),
    "so " + prose(1, 40).upper().replace(" ", ", ") + " end",
    " ".join(prose(1, 40).split()[:9]),
    " ".join(prose(1, 40).split()[5:15]) + " x " + " ".join(prose(1, 40).split()[20:31]),
    prose(3, 9) + prose(5, 50),
    "élan vital Élan VITAL élan-vital",
    "word " * 30,
    prose(4, 12) + " " + prose(2, 10),
    prose(6, 3000) + " " + prose(2, 10),
    prose(6, 200),
    prose(6, 200),
]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200])
def test_leaks_match_a_plain_search(spark, documents, broadcast_bytes):
    draw = random.Random(3)
    texts = TEXTS + [" ".join(draw.choice(WORDS[:3]) for _ in range(draw.randrange(40))) for _ in range(60)]
    items = ITEMS + [(20 + i, " ".join(draw.choice(WORDS[:3]) for _ in range(draw.randrange(14)))) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(documents(texts), benchmark, broadcast_bytes=broadcast_bytes).collect()
    assert len(found) == len(texts)
    known = [i for i in items if i[0] is not None and i[1] is not None]
    for row in found:
        assert (row["n_words"], row["n_hit"], row["items"]) == plain_leaks(texts[row["doc_id"]], known), texts[row["doc_id"]]


def test_documents_or_only_passages_go(spark, documents):
    passage = prose(1, 40)
    texts = [None, "", "Before it. " + passage + "! Ünd after.", passage, prose(8), passage + " " + prose(9, 5) + " " + passage]
    docs = documents(texts)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {0: None, 1: "", 4: prose(8)}
    cleaned = leaks.without_leaks(docs, benchmark, whole_documents=False)
    assert cleaned.schema == docs.schema
    want = {0: None, 1: "", 2: "Before it. ! Ünd after.", 3: "", 4: prose(8), 5: " " + prose(9, 5) + " "}
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == want


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    row = leaks.find_leaks(documents(["some words"]), benchmark).first()
    assert (row["n_words"], row["n_hit"], row["items"], row["spans"]) == (2, 0, [], [])
    assert leaks.find_leaks(documents(["x"]).limit(0), benchmark).count() == 0
