"""Finding passages of benchmarks in training texts, and taking them out.

The windows of ten words of all benchmark items form a hash set that every
task gets. Training texts are scanned once: a window whose hash is in the set
is compared word for word. A benchmark larger than one broadcast is dealt into
blocks, each with its own scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from churnscope.llm.batches import stored, text_bytes
from churnscope.llm.words import byte_kinds, split_words, text_blocks

WINDOW = 10
# Benchmark text held by one broadcast.
BROADCAST_BYTES = 16 << 20
# ASCII letters, digits and every character beyond ASCII make up words.
KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))
SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
FOUND = {"n_words": LongType(), "n_hit": LongType(), "items": ArrayType(StringType()), "spans": SPANS}


def window_hashes(codes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of each ``size`` neighbouring codes."""
    found = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for at in range(size):
        found = found * np.uint64(factor) + codes[at : at + len(found)].astype(np.uint64) + np.uint64(1)
    return found ^ (found >> np.uint64(29))


class WindowSet:
    """The different windows of some items that have ``size`` words each, and the items they are of."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int):
        self.size, self.factor = size, 0x9E3779B97F4A7C15
        windows, which = np.unique(codes[starts[:, None] + np.arange(size)], axis=0, return_inverse=True)
        while True:
            hashes = window_hashes(windows.ravel(), size, self.factor)[::size]
            order = np.argsort(hashes)
            self.hashes = hashes[order]
            if (self.hashes[1:] != self.hashes[:-1]).all():
                break
            self.factor += 2
        self.windows = windows[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.column_stack([place[which.ravel()], items]), axis=0)
        self.items = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))

    def find(self, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin in ``codes``, and which they are. Unknown words have negative codes."""
        if len(codes) < self.size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        last = self.size - 1
        unknown = np.concatenate([[0], np.cumsum(codes < 0)])
        whole = (unknown[self.size :] == unknown[: -self.size]) & (rows[last:] == rows[: len(rows) - last])
        at = np.flatnonzero(whole)
        hashes = window_hashes(codes, self.size, self.factor)[at]
        which = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[which] == hashes
        at, which = at[hit], which[hit]
        same = (codes[at[:, None] + np.arange(self.size)] == self.windows[which]).all(axis=1)
        return at[same], which[same]


class LeakFinder:
    """Looks up windows of benchmark items in batches of texts."""

    def __init__(self, item_ids: list[str], texts: list[str], width: int = WINDOW):
        words = split_words(pa.array([t.encode() for t in texts], pa.binary()), KINDS)
        self.item_ids, self.vocabulary = np.array(item_ids, object), words.vocabulary
        counts = np.bincount(words.rows, minlength=len(texts))
        sizes = np.minimum(counts, width)[words.rows]
        left = np.cumsum(counts)[words.rows] - np.arange(len(words.rows))
        self.sets = []
        for size in np.unique(sizes).tolist():
            starts = np.flatnonzero((sizes == size) & (left >= size))
            self.sets.append(WindowSet(words.codes, starts, words.rows[starts], size))

    def search(self, texts: pa.Array, earlier: pa.Array, known: pa.Array) -> list[pa.Array]:
        """The columns of ``FOUND``, adding to the spans and items found ``earlier``."""
        words = split_words(texts, KINDS)
        codes = pc.fill_null(pc.index_in(words.vocabulary, value_set=self.vocabulary), -1).to_numpy()[words.codes]
        edges = np.zeros(len(codes) + 1, np.int64)
        items = [set(row or ()) for row in known.to_pylist()]
        for windows in self.sets:
            at, which = windows.find(codes, words.rows)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + windows.size, -1)
            for row, window in np.unique(np.column_stack([words.rows[at], which]), axis=0).tolist():
                items[row].update(self.item_ids[windows.items[windows.first_item[window] : windows.first_item[window + 1]]])
        text_starts = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))])
        for row, spans in enumerate(earlier.to_pylist()):
            for span in spans or ():
                np.add.at(edges, np.searchsorted(words.starts, text_starts[row] + span["start"]), 1)
                np.add.at(edges, np.searchsorted(words.starts, text_starts[row] + span["end"]), -1)
        hit = np.cumsum(edges[:-1]) > 0
        rows = words.rows
        joined = hit[1:] & hit[:-1] & (rows[1:] == rows[:-1])
        first, last = hit.copy(), hit.copy()
        first[1:] &= ~joined
        last[:-1] &= ~joined
        places = np.searchsorted(rows[first], np.arange(len(texts) + 1)).astype(np.int32)
        begin = words.starts[first] - text_starts[rows[first]]
        end = words.ends[last] - text_starts[rows[last]]
        return [
            pa.array(np.bincount(rows, minlength=len(texts)), pa.int64()),
            pa.array(np.bincount(rows[hit], minlength=len(texts)), pa.int64()),
            pa.array([sorted(row) for row in items], pa.list_(pa.string())),
            pa.ListArray.from_arrays(places, pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["start", "end"])),
        ]


def search_rows(docs: DataFrame, carried: Column, benchmark: DataFrame, width: int, broadcast_bytes: int) -> DataFrame:
    """``carried`` as ``document`` with the columns of ``FOUND``, for each row of ``docs``."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // broadcast_bytes
    nothing = [F.lit(None).cast(FOUND[name]).alias(name) for name in ("items", "spans")]
    rows = docs.select(carried.alias("document"), text_bytes(), *nothing)
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).distinct().collect()
        finder = spark.sparkContext.broadcast(LeakFinder([r["item_id"] for r in block], [r["text"] for r in block], width))
        more = number + 1 < blocks
        kept = rows.select("document", "text") if more else rows.select("document")

        def run(batches: Iterable[pa.RecordBatch], finder=finder, names=kept.columns) -> Iterator[pa.RecordBatch]:
            for part in text_blocks(batches):
                found = finder.value.search(*(part.column(name) for name in ("text", "spans", "items")))
                yield pa.RecordBatch.from_arrays([part.column(name) for name in names] + found, [*names, *FOUND])

        rows = rows.mapInArrow(run, StructType(kept.schema.fields + [StructField(*field) for field in FOUND.items()]))
        if more:
            rows = stored(rows)
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Where benchmark passages stand in each document.

    A window is ``width`` words of an item in a row; an item with fewer words
    is one window. Words are runs of ASCII letters, digits and characters
    beyond ASCII, compared without regard to the case of ``A`` to ``Z``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a window that occurs), ``items`` (sorted ids of the items
    with such windows, as strings) and ``spans`` (``start`` and ``end`` of the
    passages in bytes of UTF-8). A NULL text has no words. Items without id or
    text are left out, and items that share an id count as one.
    """
    return search_rows(docs, F.col("doc_id"), benchmark, width, broadcast_bytes).withColumnRenamed("document", "doc_id")


def without_leaks(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, width: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, or only without the passages.

    Columns stay as they are. A document that is all passage ends up empty
    when only passages are taken out.
    """
    rows = search_rows(docs, F.struct("*"), benchmark, width, BROADCAST_BYTES)
    if whole_documents:
        return rows.where("n_hit = 0").select("document.*")
    text = F.col("document.text").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length(text).cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    cleaned = F.when(F.col("n_hit") == 0, F.col("document.text")).otherwise(F.array_join(pieces, ""))
    return rows.select(*[cleaned.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
