"""SimHash fingerprints, their links and connected components."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from churnscope.llm import components, simhash
from tests.llm.conftest import prose


def plain_fingerprint(text: str) -> int:
    """Bit by bit, as defined."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "É ß\x1fa b  c\x0bd\x0ce\rf", "a b c " * 400, prose(1), prose(2, 70_000)])
def test_fingerprint_is_as_defined(text):
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def plain_components(items, linked):
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def test_every_close_pair_shares_a_key():
    draw = random.Random(5)
    for _ in range(300):
        value = draw.getrandbits(64)
        near = value
        for bit in draw.sample(range(64), 3):
            near ^= 1 << bit
        assert any(value & m == near & m for m in simhash.block_masks())


@pytest.mark.parametrize("group_rows", [5, 2000])
def test_links_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(simhash, "GROUP_ROWS", group_rows)
    draw = random.Random(6)
    values = [0, (1 << 64) - 1]
    for _ in range(40):  # chains of neighbours, some of them long
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            values.append(value)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                value ^= 1 << bit
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.close_fingerprints(prints).collect()]
    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3]
    assert plain_components(values, links) == plain_components(values, close)


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 500)]
    ring = [(5000 + i, 5000 + (i + 1) % 40) for i in range(40)]
    links = spark.createDataFrame([*chain, *star, *ring, (7, 7)], "a long, b long")
    roots = {r["id"]: r["root"] for r in components.connected_components(links).collect()}
    assert len(roots) == 301 + 500 + 40
    for ids in (range(301), range(1000, 1500), range(5000, 5040)):
        assert len({roots[i] for i in ids}) == 1 and roots[ids[0]] in ids


def test_groups_match_brute_force(documents):
    texts = [prose(i) for i in range(40)]
    texts += [t.upper() for t in texts[:5]] + [prose(1, 3000), prose(1, 3000) + " tail"]
    texts += [None, "", "  ", "same"] + ["same"] * 50
    rows = simhash.simhash_groups(documents(texts)).collect()
    prints = [plain_fingerprint(t or "") for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in rows} == plain_components(range(len(texts)), pairs)
    assert all(np.int64(r["fingerprint"]).view(np.uint64) == prints[r["doc_id"]] for r in rows)


def test_empty_table(documents):
    assert simhash.simhash_groups(documents([])).count() == 0
