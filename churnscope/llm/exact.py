"""Exact deduplication with a cuckoo-filter index of live text digests.

The digests are dealt into buckets, one task each. A bucket keeps the full
SHA-256 digests it holds and, in front of them, a cuckoo filter of 16-bit
fingerprints. A digest that misses the filter is certainly new and is
inserted at once; a hit is verified against the bucket's stored digests,
because fingerprints can collide. The filter also forgets digests whose last
document is withdrawn, and it grows by re-inserting the stored keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import stored

SLOTS = 4
MOVES = 200
INDEX_SCHEMA = "text_sha256 binary, documents long, last_id long"


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints; no false negatives.

    ``add`` returns False when the keys don't fit. The caller then builds a
    larger filter from its stored keys.
    """

    def __init__(self, keys_expected: int = 1000):
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys_expected) / (SLOTS * 0.8)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.random = np.random.default_rng(7)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ (prints.astype(np.int64) * 0x5BD1E995 & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first = self._places(keys)
        found = self.table[first] == prints[:, None]
        return (found | (self.table[self._other(prints, first)] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        prints, bucket = self._places(keys)
        bucket = np.where(self.table[bucket].all(axis=1), self._other(prints, bucket), bucket)
        for _ in range(MOVES):
            if not len(prints):
                return True
            # One key a bucket and step; the others wait for the next step.
            _, turn = np.unique(bucket, return_index=True)
            rows = self.table[bucket[turn]]
            free = rows == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), self.random.integers(0, SLOTS, len(turn)))
            moved = rows[np.arange(len(turn)), slot]
            self.table[bucket[turn], slot] = prints[turn]
            out = moved != 0
            wait = np.ones(len(prints), bool)
            wait[turn] = False
            evicted = self._other(moved[out], bucket[turn][out])
            prints = np.concatenate([prints[wait], moved[out]])
            bucket = np.concatenate([bucket[wait], evicted])
        return False

    def remove(self, key: int) -> None:
        """Forget one key that was added before."""
        prints, first = self._places(np.array([key], np.uint64))
        for bucket in (first[0], self._other(prints, first)[0]):
            at = np.flatnonzero(self.table[bucket] == prints[0])
            if len(at):
                self.table[bucket, at[0]] = 0
                return


class DigestIndex:
    """One bucket: live digests with their document count and largest id."""

    def __init__(self):
        self.content: dict[bytes, list] = {}
        self.filter = CuckooFilter()

    def apply(self, digests: list[bytes], counts: list[int], ids: list[int | None]) -> None:
        """Count documents in, or out where the count is negative."""
        keys = np.array([int.from_bytes(d[:8], "little") for d in digests], np.uint64)
        new: dict[bytes, int] = {}
        for digest, key, count, last, hit in zip(
            digests, keys.tolist(), counts, ids, self.filter.contains(keys).tolist(), strict=True
        ):
            entry = self.content.get(digest) if hit or digest in new else None
            if entry is None:
                if count > 0:
                    self.content[digest] = [count, last]
                    new[digest] = key
                continue
            entry[0] += count
            if count > 0 and last is not None and (entry[1] is None or last > entry[1]):
                entry[1] = last
            if entry[0] <= 0:
                del self.content[digest]
                if new.pop(digest, None) is None:
                    self.filter.remove(key)
        if new and not self.filter.add(np.fromiter(new.values(), np.uint64, len(new))):
            self._grow()

    def _grow(self) -> None:
        keys = np.array([int.from_bytes(d[:8], "little") for d in self.content], np.uint64)
        room = 2 * len(keys)
        self.filter = CuckooFilter(room)
        while not self.filter.add(keys):
            room *= 2
            self.filter = CuckooFilter(room)


def _combined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so a common text leaves a task as few rows."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by("text_sha256")
        table = table.aggregate([("documents", "sum"), ("last_id", "max")])
        yield from table.rename_columns(["text_sha256", "documents", "last_id"]).combine_chunks().to_batches()


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = DigestIndex()
    for batch in batches:
        index.apply(*(batch.column(name).to_pylist() for name in ("text_sha256", "documents", "last_id")))
    entries = list(index.content.items())
    for start in range(0, len(entries), 10_000):
        part = entries[start : start + 10_000]
        yield pa.RecordBatch.from_pydict(
            {
                "text_sha256": pa.array([d for d, _ in part], pa.binary()),
                "documents": pa.array([e[0] for _, e in part], pa.int64()),
                "last_id": pa.array([e[1] for _, e in part], pa.int64()),
            }
        )


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each text; a NULL text counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    return docs.select("doc_id", digest.alias("text_sha256"))


def digest_index(added: DataFrame, withdrawn: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """The live digests after documents came and went.

    ``added`` and ``withdrawn`` are results of ``text_digests``; ``index`` is
    an earlier result to carry on from. Returns ``text_sha256``, ``documents``
    (live ones with that text) and ``last_id``, the largest ``doc_id`` seen
    with it. Withdrawals are counted after all additions.
    """

    def events(rows: DataFrame, sign: int) -> DataFrame:
        rows = rows.select("text_sha256", F.lit(sign).cast("long").alias("documents"), F.col("doc_id").alias("last_id"))
        return rows.mapInArrow(_combined, INDEX_SCHEMA)

    parts = events(added, 1)
    if index is not None:
        parts = parts.union(index.select("text_sha256", "documents", "last_id"))
    if withdrawn is None:
        return parts.repartition("text_sha256").mapInArrow(_indexed, INDEX_SCHEMA)
    parts = parts.union(events(withdrawn, -1)).repartition("text_sha256")
    return parts.sortWithinPartitions(F.col("documents") < 0).mapInArrow(_indexed, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text; the largest ``doc_id`` stays.

    Returns a row per document: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (binary). NULL and empty texts are equal to
    each other. A document without an id stays only if its whole group has
    none. Rows that repeat an id with the same text share one decision.
    """
    digests = stored(text_digests(docs))
    index = stored(digest_index(digests))
    index = index.select("text_sha256", F.col("last_id").alias("keep_id"), F.col("documents").alias("group_size"))
    return digests.join(index, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
