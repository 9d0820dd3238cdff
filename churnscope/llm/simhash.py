"""Near-duplicates by SimHash fingerprints that differ in few bits.

A fingerprint is cut into blocks. Two that differ in at most ``bits`` bits
must agree on all but ``bits`` of the blocks, so every choice of agreeing
blocks becomes a join key, and each pair that shares a key is verified by its
Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import partition_table, slices, stored, text_bytes
from churnscope.llm.components import connected_components, merge, shared_out

SHINGLE_WORDS = 3
BITS = 3
BLOCKS = 6
GROUP_ROWS = 2000
HASH_SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set
    if over half the shingles' XXH64 hashes have it. A text with fewer words
    than a shingle is one shingle; without words the fingerprint is zero.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    width = min(words, len(found))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - width + 1]
    spans = map(slice, starts.tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 * 256):
        bits = np.unpackbits(hashes[start : start + 255 * 256].view(np.uint8), bitorder="little").reshape(-1, 64)
        # Up to 255 ones fit a byte, and bytes are added many at a time.
        even = len(bits) // 255 * 255
        ones += bits[:even].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[even:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every whole text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = np.array([fingerprint(t, words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(bits: int = BITS, blocks: int = BLOCKS) -> list[int]:
    """A mask for each choice of the blocks that a close pair may share."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - bits)]


def _linked(bits: int):
    """Turn the rows of a partition into links that keep close fingerprints together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = partition_table(batches)
        if table is None:
            return
        prints, bucket = (column.to_numpy() for column in table.columns)
        order = np.argsort(bucket, kind="stable")
        prints, bucket = prints[order].view(np.uint64), bucket[order]
        root = np.arange(len(prints))
        at, apart = root[:-1], 1
        while len(at):
            at = at[at + apart < len(prints)]
            at = at[bucket[at] == bucket[at + apart]]
            near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= bits]
            if len(near):
                root = merge(root, near, near + apart)
            apart += 1
        linked = np.flatnonzero(root != np.arange(len(root)))
        pairs = np.unique(np.stack([prints[linked], prints[root[linked]]]), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def close_fingerprints(prints: DataFrame, bits: int = BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``bits`` bits.

    Within a task only a spanning set of links is returned, so a large group
    of near copies yields a link for each member, not one for each pair.
    """
    masks = [m - (1 << 64) if m >= 1 << 63 else m for m in block_masks(bits, blocks)]
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    rows = shared_out(rows, ["key"], "fingerprint", GROUP_ROWS)
    rows = rows.select("fingerprint", F.xxhash64("key", "low", "high").alias("bucket"))
    return rows.repartition("bucket").mapInArrow(_linked(bits), "a long, b long")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row per document: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` of the group. Texts that are
    NULL, empty or blank all have fingerprint zero and form a group like any
    other. A row without ``doc_id`` is grouped too but never names the group.
    """
    prints = stored(fingerprints(docs, words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_fingerprints(distinct, bits))
    joined = distinct.join(roots, distinct["fingerprint"] == roots["id"], "left")
    joined = stored(joined.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = stored(joined.groupBy("root").agg(F.min("first_id").alias("component_id")))
    groups = stored(joined.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
