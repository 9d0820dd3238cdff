"""Tokenisation, packing and length counts."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnscope.llm import lengths, packing
from churnscope.llm.tokens import encoder
from tests.llm.conftest import prose

ODD = [None, "", " ", "  a\t\n\n b ", "naïve café 日本語 🙂", "<|endoftext|>x", "it's 12³ ½ 'LL", "\x00\x01", "x" * 5000, " " * 3000]


@pytest.fixture(scope="module")
def plain():
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: full.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_full_tokenizer(plain):
    own = encoder(os.environ["TOKENIZER_DIR"])
    for text in [*ODD, prose(1, 3000), "before" + " " * 2_000_000 + "\n\tafter"]:
        assert own.ids(text).tolist() == plain(text)
        assert own.text(own.ids(text)) == (text or "")


def test_best_fit_fills_gaps_exactly():
    sizes = np.array([5, 5, 3, 7, 10, 2, 8])
    bins, offsets, fill = packing.best_fit(sizes, 10)
    assert fill.tolist() == [10] * 4
    for b in range(4):
        items = sorted((offsets[i], sizes[i]) for i in np.flatnonzero(bins == b))
        assert [o for o, _ in items] == [sum(s for _, s in items[:i]) for i in range(len(items))]


def test_only_the_first_piece_is_short():
    assert packing.cuts(5, 5) == [(0, 5)]
    assert packing.cuts(12, 5) == [(0, 2), (2, 5), (7, 5)]


def test_packing_is_gapless_complete_and_tight(documents, plain):
    texts = [*ODD, *(prose(i, 30 + 37 * i % 900) for i in range(300)), prose(5, 9000)]
    docs = documents(texts).repartition(9)
    packed = packing.pack_documents(docs, capacity=512)
    rows = packed.collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert sorted(pieces) == list(range(len(texts)))
    for doc_id, parts in pieces.items():
        ids, parts = [*plain(texts[doc_id]), 0], sorted(parts, key=lambda r: r["piece"])
        assert [r["piece"] for r in parts] == list(range(len(parts)))
        assert sum(r["length"] for r in parts) == len(ids)
        for r in parts:
            own = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")
            assert len(own) == r["length"] and zlib.crc32(own.tobytes()) == r["ids_crc32"]
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == parts[0]["fill"] <= 512
    least = -(-sum(r["length"] for r in rows) // 512)
    assert len(sequences) <= 1.02 * least + 1

    built = {r["sequence_id"]: r["ids"] for r in packing.sequence_tokens(docs, packed).collect()}
    assert {k: len(v) for k, v in built.items()} == {k: v[0]["fill"] for k, v in sequences.items()}
    for r in rows:
        own = [*plain(texts[r["doc_id"]]), 0][r["start"] : r["start"] + r["length"]]
        assert built[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == own


def test_repeated_rows_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d")], "doc_id long, text string")
    rows = packing.pack_documents(docs.coalesce(1)).collect()
    assert len(rows) == 3 and len({r["offset"] for r in rows}) == 3


def test_limits_match_brute_force(documents, plain, monkeypatch):
    monkeypatch.setattr(lengths, "BLOCK_LENGTHS", 50)
    texts = [*ODD, *(prose(i, 17 * i % 400) for i in range(80))]
    counts = [len(plain(t)) for t in texts]
    rows = lengths.context_limits(lengths.length_histogram(documents(texts))).collect()
    assert sorted(r["length"] for r in rows) == sorted(set(counts))
    for r in rows:
        limit = r["length"]
        assert r["documents"] == counts.count(limit)
        assert r["longer_documents"] == sum(n > limit for n in counts)
        assert r["longer_tokens"] == sum(n for n in counts if n > limit)
        assert r["total_tokens"] == sum(counts)
        assert r["truncated_tokens"] == sum(min(n, limit) for n in counts)
        assert r["fitting_share"] == pytest.approx(sum(n <= limit for n in counts) / len(counts))


def test_empty_table(documents):
    docs = documents([])
    assert packing.pack_documents(docs).count() == 0
    assert lengths.context_limits(lengths.length_histogram(docs)).count() == 0
