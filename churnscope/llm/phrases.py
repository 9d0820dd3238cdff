"""Mining collocations: phrases that occur more often than their parts suggest.

Phrases and their counts form a stream that is sorted twice. In prefix order a
phrase follows its own beginnings, in suffix order its own endings, so one pass
over each order meets the counts of all parts of a phrase just before it and
those of its extensions just after. No count is looked up by key, and a pass
holds one phrase with its parts at a time.

Only phrases whose pairs of neighbouring words are all frequent can be frequent.
The pairs are counted first, and a Bloom filter of the frequent ones spares the
count of most phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.batches import stored, text_bytes
from churnscope.llm.filters import BYTES_PER_KEY, build_filters, contains, mixed
from churnscope.llm.words import Words, byte_kinds, split_words, text_blocks

FEWEST = 100
LONGEST = 5
FIRST_ROWS = 2000
KINDS = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
UNKNOWN_LANGUAGE = "und"
FILTER_BYTES = 32 << 20
# Parts in which the leading phrases of one language are found before the last choice.
RANKING_PARTS = 64
COUNT_SCHEMA = "lang string, phrase string, n long"


def pair_keys(words: Words, langs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A mixed hash of each two words in a row with their language, and whether no break parts them."""
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.vocabulary.to_pylist()], np.uint64)[words.codes]
    language = np.array([xxhash.xxh64_intdigest(lang) for lang in langs], np.uint64)[words.rows]
    keys = mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + language[:-1])
    return keys, words.runs[1:] == words.runs[:-1]


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of each pair of words in a block of texts."""
    for part in text_blocks(batches):
        words = split_words(part.column("text"), KINDS)
        if len(words.codes) > 1:
            keys, together = pair_keys(words, part.column("lang").to_pylist())
            keys, counts = np.unique(keys[together], return_counts=True)
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": counts})


def phrase_counts(words: Words, langs: list[str], frequent: np.ndarray, longest: int) -> Iterator[tuple[list[str], pa.Array, np.ndarray]]:
    """Language, phrase and number for the phrases of a block whose pairs may all be frequent.

    The phrase without words comes first, with the number of all words.
    """
    names, language = np.unique(np.array(langs, object), return_inverse=True)
    language = language[words.rows]
    counts = np.bincount(language, minlength=len(names))
    yield names.tolist(), pa.array([""] * len(names)), counts
    if not len(words.codes):
        return
    keys, together = pair_keys(words, langs)
    joined = np.append(together & contains(frequent, keys), False)
    at, group = np.arange(len(words.codes)), language
    for size in range(1, longest + 1):
        # A phrase is told apart by the number of its beginning and its last word.
        key = group * len(words.vocabulary) + words.codes[at + size - 1]
        _, first, group, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        parts = [words.vocabulary.take(pa.array(words.codes[at[first] + i])) for i in range(size)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
        yield names[language[at[first]]].tolist(), phrases.cast(pa.large_string()), counts
        more = joined[at + size - 1]
        at, group = at[more], group[more]
        if not len(at):
            return


def frequent_phrases(docs: DataFrame, fewest: int = FEWEST, longest: int = LONGEST) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that occur ``fewest`` times.

    ``docs`` has ``text`` and ``lang``. The row with an empty ``phrase`` has
    the number of all words of its language.
    """
    texts = docs.select(text_bytes(), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    pairs = texts.mapInArrow(_pairs, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.where(F.col("n") >= fewest).select(F.lit(0).cast("long").alias("shard"), "key"))
    size = max(1, min(FILTER_BYTES, BYTES_PER_KEY * pairs.count()) // 8)
    frequent = docs.sparkSession.sparkContext.broadcast(build_filters(pairs, {0: size})[0])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches):
            words = split_words(part.column("text"), KINDS)
            for langs, phrases, counts in phrase_counts(words, part.column("lang").to_pylist(), frequent.value, longest):
                yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": phrases.cast(pa.string()), "n": counts})

    counts = texts.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= fewest) | (F.col("phrase") == ""))


def met_in_order(batches: Iterable[pa.RecordBatch], parts: str, backwards: bool) -> Iterator[pa.RecordBatch]:
    """Pass over phrases sorted by their words, or by their words ``backwards``.

    Adds the list ``parts``: the counts of the first one, two, ... words in
    that order. ``extended`` becomes the largest count of a phrase with one
    more word, if it isn't larger already.
    """
    open_phrases: list[tuple[str, list[str], dict]] = []
    done: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            words = row["phrase"].split(" ")
            if backwards:
                words.reverse()
            while open_phrases and (open_phrases[-1][0] != row["lang"] or words[: len(open_phrases[-1][1])] != open_phrases[-1][1]):
                done.append(open_phrases.pop()[2])
            row[parts] = [earlier["n"] for *_, earlier in open_phrases]
            if open_phrases:
                parent = open_phrases[-1][2]
                parent["extended"] = max(parent["extended"], row["n"])
            open_phrases.append((row["lang"], words, row))
        # The batch may hold a column of nothing yet, whose type its rows can't tell.
        fields = [f for f in batch.schema if f.name != parts] + [pa.field(parts, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_pylist(done, pa.schema(fields))
        done = []
    if open_phrases:
        yield pa.RecordBatch.from_pylist([row for *_, row in open_phrases], pa.schema(fields))


def weakest_cut(count: int, total: int, lefts: list[int], rights: list[int]) -> tuple[int, int, int]:
    """Score, left count and right count of the cut of a phrase that holds it together least.

    The score is a thousand times the ratio of the phrase's share to what the
    shares of both parts would give, rounded down; among equals the first cut
    counts. Python integers keep it exact.
    """
    cuts = zip(lefts, reversed(rights), strict=True)
    score, _, left, right = min((1000 * count * total // (left * right), at, left, right) for at, (left, right) in enumerate(cuts))
    return score, left, right


def _scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in met_in_order(batches, "rights", backwards=True):
        rows = [row for row in batch.to_pylist() if row["lefts"]]
        cuts = [weakest_cut(row["n"], row["total"], row["lefts"], row["rights"]) for row in rows]
        columns = {name: [row[name] for row in rows] for name in ("lang", "phrase", "n", "total", "extended")}
        columns |= {name: [cut[i] for cut in cuts] for i, name in enumerate(("score", "left_n", "right_n"))}
        kinds = [pa.string()] * 2 + [pa.int64()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), kinds, strict=True)], list(columns))


def collocations(docs: DataFrame, fewest: int = FEWEST, longest: int = LONGEST, absorbed_share: int = 100) -> DataFrame:
    """Phrases of two to ``longest`` words with how strongly they hold together.

    ``docs`` has ``text`` and ``lang`` (NULL: ``und``). Texts are split at
    sentence marks and line ends, and phrases never cross these. ``A`` to ``Z``
    count as lower case. Each language is counted by itself.

    Returns ``lang``, ``phrase``, its number ``n``, ``left_n`` and ``right_n``
    of the two parts it is most easily cut into, ``total`` words of the
    language and ``score``. A phrase is left out if a longer one around it has
    at least ``absorbed_share`` percent of its occurrences.
    """
    counts = stored(frequent_phrases(docs, fewest, longest))
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    rows = counts.where(F.col("phrase") != "").join(totals, "lang")
    rows = rows.select("lang", "phrase", "n", "total", F.lit(0).cast("long").alias("extended"))
    words = F.split("phrase", " ")
    schema = "lang string, phrase string, n long, total long, extended long"
    rows = rows.repartition("lang", words[0]).sortWithinPartitions("lang", words)
    rows = rows.mapInArrow(lambda batches: met_in_order(batches, "lefts", backwards=False), f"{schema}, lefts array<long>")
    rows = rows.repartition("lang", F.element_at(words, -1)).sortWithinPartitions("lang", F.reverse(words))
    rows = rows.mapInArrow(_scored, f"{schema}, score long, left_n long, right_n long")
    return rows.where(100 * F.col("extended") < absorbed_share * F.col("n")).drop("extended")


def leading(rows: DataFrame, group: str, order: list[Column], first_rows: int = FIRST_ROWS) -> DataFrame:
    """The ``first_rows`` rows of each ``group`` with their ``rank`` from 1.

    Parts of a group are cut to that length first, so no task sorts a whole one.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(RANKING_PARTS))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, part).orderBy(*order))).where(F.col("rank") <= first_rows)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col("rank") <= first_rows)
