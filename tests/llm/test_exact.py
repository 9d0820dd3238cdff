"""Exact deduplication and its cuckoo-filter index."""

from __future__ import annotations

import hashlib

import numpy as np

from churnscope.llm import exact
from churnscope.llm.exact import CuckooFilter, DigestIndex


def test_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 40_000, np.uint64)
    held, other = keys[:20_000], keys[20_000:]
    cuckoo = CuckooFilter(len(held))
    assert cuckoo.add(held)
    assert cuckoo.contains(held).all()
    assert cuckoo.contains(other).mean() < 0.01


def test_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 500, np.uint64)
    cuckoo = CuckooFilter(500)
    assert cuckoo.add(keys)
    for key in keys[:250].tolist():
        cuckoo.remove(key)
    assert cuckoo.contains(keys[250:]).all()
    assert not cuckoo.contains(keys[:250]).any()


def test_full_filter_says_so():
    assert not CuckooFilter(10).add(np.random.default_rng(3).integers(0, 1 << 63, 1000, np.uint64))


def test_index_grows_and_verifies_hits():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(20_000)]
    index = DigestIndex()
    for start in range(0, len(digests), 1000):
        part = digests[start : start + 1000]
        index.apply(part, [1] * 1000, list(range(start, start + 1000)))
    assert len(index.content) == 20_000
    # The same first 8 bytes give the same filter entry but another text.
    near = digests[5][:8] + bytes(24)
    index.apply([near, digests[5]], [1, 1], [50_000, 60_000])
    assert index.content[near] == [1, 50_000] and index.content[digests[5]] == [2, 60_000]


def brute_force(texts):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_groups_match_brute_force(documents):
    texts = ["a", "b", "a", None, "", "A", "a ", "é", "é", "x" * 200_000, "x" * 200_000] + ["copy"] * 300
    rows = exact.exact_duplicates(documents(texts).repartition(7)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == brute_force(texts)
    assert all(bytes(r["text_sha256"]) == hashlib.sha256((texts[r["doc_id"]] or "").encode()).digest() for r in rows)


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    rows = exact.exact_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in rows) == [
        ("3", "3", 2, True),
        ("None", "3", 2, False),
        ("None", "None", 1, True),
    ]


def test_empty_table(documents):
    assert exact.exact_duplicates(documents([])).count() == 0


def test_withdrawn_documents_leave_the_index(documents):
    digests = exact.text_digests(documents(["a", "b", "a", "c"]))
    first = exact.digest_index(digests)
    left = exact.digest_index(digests.limit(0), withdrawn=digests.where("doc_id IN (0, 1)"), index=first)
    counts = {bytes(r["text_sha256"]): r["documents"] for r in left.collect()}
    assert counts == {hashlib.sha256(t).digest(): 1 for t in (b"a", b"c")}
