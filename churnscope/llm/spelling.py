"""Grouping spelling variants: each word with the common word one edit away.

All words that one edit can make of a word are generated as hashes and looked
up in Bloom filters of the vocabulary, one for each word length. Only edits
that pass become text and are joined with the vocabulary, which removes false
positives. A larger vocabulary than a broadcast may hold is dealt into several
sets of filters by hash, one round of lookups for each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import stored
from churnscope.llm.filters import BYTES_PER_KEY, build_filters, contains, mixed

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
# Longer words share one filter.
LONGEST_SHARD = 40
BROADCAST_BYTES = 32 << 20
# Letters of words whose edits are generated at a time.
LETTERS_AT_ONCE = 1 << 16
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters, ``A`` to ``Z`` in lower case."""
    lowered = F.translate("text", UPPER, UPPER.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def word_counts(words: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words long and frequent enough."""
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= fewest)


def powers(length: int) -> np.ndarray:
    """``FACTOR`` to the powers 0 to ``length``, modulo 2 to the 64th."""
    found = np.full(length + 1, FACTOR, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their code points as a matrix."""
    words = np.array(words.to_pylist(), object)
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        step = max(1, LETTERS_AT_ONCE // length)
        for start in range(0, len(at), step):
            part = at[start : start + step]
            points = np.frombuffer("".join(words[part]).encode("utf-32-le"), np.uint32)
            yield part, points.reshape(len(part), length).astype(np.uint64)


def edited(points: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray]]:
    """The edits of words of one length, as hashes.

    Yields a place, the words edited there, their new letters (None: the
    letter goes) and the mixed hashes of the results. A letter is only replaced
    by later ones of the alphabet and none is inserted: the other word of such
    a pair has the edit that leads here.
    """
    count, length = points.shape
    power = powers(length)
    terms = points * power[:length]
    before = np.zeros((count, length + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    total = before[:, -1]
    for place in range(length):
        letter = points[:, place]
        # Of equal neighbours, taking out either gives the same word.
        rows = np.flatnonzero(letter != points[:, place - 1]) if place else np.arange(count)
        after = (total[rows] - before[rows, place + 1]) * np.uint64(INVERSE)
        yield place, rows, None, mixed(before[rows, place] + after)
        rows, new = np.nonzero(letter[:, None] < alphabet)
        new = alphabet[new]
        yield place, rows, new, mixed(total[rows] + (new - letter[rows]) * power[place])


def word_hashes(points: np.ndarray) -> np.ndarray:
    return mixed((points * powers(points.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def near_words(vocabulary: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """All pairs of words of ``vocabulary`` exactly one edit apart, both ways.

    An edit inserts, deletes or replaces one code point. ``vocabulary`` has
    unique ``word`` values with their ``n`` and is read several times. Returns
    ``word``, ``n``, ``near`` and ``near_n``.
    """
    spark = vocabulary.sparkSession
    shard = F.least(F.char_length("word"), F.lit(LONGEST_SHARD)).cast("long")
    sizes = {r["shard"]: r["count"] for r in vocabulary.groupBy(shard.alias("shard")).count().collect()}
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.where("letter <> ''").collect()), np.uint64)
    rounds = 1 + BYTES_PER_KEY * sum(sizes.values()) // broadcast_bytes

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in by_length(batch.column("word")):
                shards = np.full(len(rows), min(points.shape[1], LONGEST_SHARD))
                yield pa.RecordBatch.from_pydict({"shard": shards, "key": word_hashes(points).view(np.int64)})

    keys = vocabulary.select("word").mapInArrow(hashed, "shard long, key long")
    found = []
    for number in range(rounds):
        # The low bits choose bits in a filter's word, so the round is taken from others.
        mine = keys.where(F.pmod(F.shiftright("key", 30), F.lit(rounds)) == number) if rounds > 1 else keys
        words = {s: max(1, BYTES_PER_KEY * n // rounds // 8) for s, n in sizes.items()}
        filters = spark.sparkContext.broadcast(build_filters(mine, words))

        def probe(batches: Iterable[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, points in by_length(batch.column("word")):
                    length = points.shape[1]
                    at, results = [], []
                    for place, some, new, hashes in edited(points, alphabet):
                        known = filters.value.get(min(length - (new is None), LONGEST_SHARD))
                        for hit in np.flatnonzero(contains(known, hashes)).tolist() if known is not None else ():
                            row = int(rows[some[hit]])
                            word = batch.column("word")[row].as_py()
                            at.append(row)
                            results.append(word[:place] + ("" if new is None else chr(new[hit])) + word[place + 1 :])
                    if at:
                        part = batch.take(pa.array(at))
                        yield part.append_column("near", pa.array(results, pa.string()))

        found.append(vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string"))
    edits = found[0]
    for more in found[1:]:
        edits = edits.union(more)
    # Rounds can let the same false or true positive through more than once.
    edits = edits.distinct() if rounds > 1 else edits
    pairs = stored(edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"))
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(back.columns).union(back)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.

    Each step joins every word's end with that word's own end, so chains halve.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ends = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ends


def spelling_variants(vocabulary: DataFrame, ratio: int = 2, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Each word of ``vocabulary`` with the form it is a variant of.

    ``vocabulary`` has unique words with their counts ``n``. Words are near if
    one inserted, deleted or replaced code point leads from one to the other. A
    word's ``form`` is its near word of largest ``n``, the first in code-point
    order among equals, if that has at least ``ratio`` times (more than once)
    the word's ``n``. ``root`` is where its chain of forms ends, the word
    itself without one. ``n_near`` counts near words, and ``form_n`` is the
    ``n`` of the form.
    """
    vocabulary = stored(vocabulary.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(vocabulary, broadcast_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    words = vocabulary.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    common = F.col("form_n") >= ratio * F.col("n")
    words = stored(
        words.select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("form_n")).alias("form_n"),
        )
    )
    roots = last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
