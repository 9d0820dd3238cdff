"""Bloom filters built by tasks and handed to every task.

A key sets a few bits of one 64-bit word, so a lookup touches memory once.
Filters have no false negatives; callers verify what they let through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_SET = 5
BYTES_PER_KEY = 2
# Words of a filter that one row of the build holds.
SEGMENT = 1 << 16
# A larger filter costs tasks more memory than the rows it spares are worth.
LARGEST_BYTES = 1 << 26


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with every bit depending on all of theirs."""
    keys = keys.view(np.uint64)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def places(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of a filter with ``words`` words that each mixed key is in, and its bits there."""
    bits = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * BITS_SET, 6):
        bits |= np.uint64(1) << ((keys >> np.uint64(shift)) & np.uint64(63))
    return ((keys >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32), bits


def contains(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each mixed key may be in the filter."""
    at, bits = places(keys, len(words))
    return (words[at] & bits) == bits


def build_filters(keys: DataFrame, words: dict[int, int]) -> dict[int, np.ndarray]:
    """A filter of ``words[shard]`` words for each ``shard``, over its mixed ``key`` values.

    The driver receives the finished filters only, never the keys.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, found = batch.column("shard").to_numpy(), batch.column("key").to_numpy().view(np.uint64)
            at, bits = np.zeros(len(found), np.int64), np.zeros(len(found), np.uint64)
            for shard in np.unique(shards).tolist():
                mine = shards == shard
                at[mine], bits[mine] = places(found[mine], words[shard])
            columns = [batch.column("shard"), pa.array(at // SEGMENT), pa.array(at % SEGMENT), pa.array(bits.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "segment", "word", "bits"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            shard, segment, word, bits = (batch.column(name).to_numpy() for name in ("shard", "segment", "word", "bits"))
            for key in np.unique(np.column_stack([shard, segment]), axis=0).tolist():
                mine = (shard == key[0]) & (segment == key[1])
                into = segments.setdefault(tuple(key), np.zeros(SEGMENT, np.uint64))
                np.bitwise_or.at(into, word[mine], bits[mine].view(np.uint64))
        for (shard, segment), into in segments.items():
            yield pa.RecordBatch.from_pydict({"shard": [shard], "segment": [segment], "words": [into.tobytes()]})

    placed = keys.mapInArrow(place, "shard long, segment long, word long, bits long").repartition("shard", "segment")
    filters = {shard: np.zeros(size, np.uint64) for shard, size in words.items()}
    for row in placed.mapInArrow(merge, "shard long, segment long, words binary").toLocalIterator():
        start = row["segment"] * SEGMENT
        into = filters[row["shard"]][start : start + SEGMENT]
        into |= np.frombuffer(row["words"], np.uint64)[: len(into)]
    return filters


def may_be_among(keys: DataFrame) -> Callable[[str], Column]:
    """A condition that holds wherever a column has one of ``keys``, and seldom elsewhere.

    Rows that it drops before a join with ``keys`` needn't be shuffled. NULL
    counts as a key like others. With too many keys for a filter, all rows stay.
    """
    size = keys.count() * BYTES_PER_KEY // 8 + 1
    if size * 8 > LARGEST_BYTES:
        return lambda column: F.lit(True)
    hashed = keys.select(F.lit(0).cast("long").alias("shard"), F.xxhash64(keys.columns[0]).alias("key"))
    words = build_filters(hashed, {0: size})[0]

    @F.pandas_udf("boolean")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(contains(words, hashes.to_numpy().view(np.uint64)))

    return lambda column: found(F.xxhash64(column))
