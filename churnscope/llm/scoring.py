"""Scoring texts with an n-gram language model learned from the whole corpus.

Every word, pair and triple of words in the training texts counts, however
rare. The counts are spread over the cluster by n-gram: each block of texts
sends every distinct n-gram once, with its occurrences there, to the task that
adds them up. That task keeps the sums in an Elias-Fano trie and answers each
block with the counts of its n-grams over the whole corpus. From these the
texts are scored, so neither the number of tasks nor the way the texts are
split changes a score, and a frequent word or pair is no more work than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import slices, text_bytes
from churnscope.llm.trie import KEY_BITS, NUMBER_BITS, Trie

# Most text whose n-grams are counted together, and text for each task that adds them up.
TEXT_BYTES = 10 << 20
TASK_BYTES = 5 << 20
# What each word gives up of its count to the unknown word.
DISCOUNT = 0.75
# The words' own frequencies count as this many tokens after each word, and
# what follows one word as this many after each pair. Under about these, training
# texts of a sample corpus are likeliest when each token is predicted from all others.
WORD_WEIGHT, PAIR_WEIGHT = 365.0, 7.0
SLICE_ROWS = 1024
END = np.uint64(1)
# The words after a context are dealt to this many nodes of the trie.
SHARES = 256
BLOCK_BYTES = 1 << 20
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
ROLL = 0x9E3779B97F4A7C15


@cache
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """ROLL to the powers 0, 1, ... and 0, -1, ... modulo 2**64."""
    steps = [np.full(length, base, np.uint64) for base in (ROLL, pow(ROLL, -1, 1 << 64))]
    for step in steps:
        step[0] = 1
    return tuple(np.multiply.accumulate(step) for step in steps)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` with A-Z lower-cased, in order.

    Words are split at ASCII white space. All words of a block are hashed at
    once: differences of a running sum, moved to a common place.
    """
    text, found, start = text.lower(), [], 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text[start:end], np.uint8)
        length = max(BLOCK_BYTES, 1 << (len(data) - 1).bit_length()) if len(data) > 1 << 14 else 1 << 14
        forward, back = _powers(length)
        edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
        begins, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * forward[: len(data)])])
        mixed = (sums[ends] - sums[begins]) * back[begins]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(mixed ^ (mixed >> np.uint64(29)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, an end token after each, and the token count of each."""
    parts, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        hashes = word_hashes(text)
        parts += [hashes, [END]]
        lengths[i] = len(hashes) + 1
    return np.concatenate(parts).astype(np.uint64), lengths


def _block_tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``_tokens`` of a batch, with few of its texts as Python objects at a time."""
    parts = [_tokens(part.column("text").to_pylist()) for part in slices([batch], SLICE_ROWS)]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of equal size, about ``TEXT_BYTES`` at most."""
    for batch in filter(len, batches):
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        blocks = size[-1] // TEXT_BYTES + 1
        edges = np.flatnonzero(np.diff((size - 1) * blocks // size[-1], prepend=-1, append=-1))
        for start, end in zip(edges, edges[1:], strict=False):
            yield batch.slice(start, end - start)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_keys(tokens: np.ndarray) -> np.ndarray:
    return _mixed(tokens * np.uint64(ROLL)) >> np.uint64(64 - KEY_BITS)


def ngram_keys(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The keys of the word, pair and triple that end at each token, a row of each.

    The first bits of a key are the node of the context and a share of the
    words after it, the others tell the words of a node apart. A word alone has
    all bits from its own hash.
    """
    starts = np.cumsum(lengths) - lengths
    before = np.concatenate([[END], tokens[:-1]])
    before[starts] = END
    previous = np.concatenate([[END], before[:-1]])
    previous[starts] = 0
    roll, bits = np.uint64(ROLL), np.uint64(NUMBER_BITS)
    share, number = tokens % np.uint64(SHARES), tokens // np.uint64(SHARES) & np.uint64((1 << NUMBER_BITS) - 1)
    keys = np.empty((3, len(tokens)), np.uint64)
    spare = np.uint64(64 - KEY_BITS)
    keys[0] = word_keys(tokens)
    for row, context in ((1, before * roll), (2, _mixed(previous * roll + before))):
        keys[row] = _mixed((context + share) * roll) >> spare >> bits << bits | number
    return keys


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The task of each key; it never falls while the keys rise."""
    return ((keys >> np.uint64(KEY_BITS - 32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


# A row is a block of texts, or n-grams of one on their way to a ``part``, or the
# counts of these. One with a ``size`` alone is a number of tokens.
SENT_DDL = "part long, block long, size long, texts binary, keys binary, counts binary"
SENT = pa.schema([*((n, pa.int64()) for n in ("part", "block", "size")), *((n, pa.binary()) for n in ("texts", "keys", "counts"))])
CODEC = pa.Codec("zstd", compression_level=1)
TEXT_CODEC = pa.Codec("zstd", compression_level=9)


def packed(values: np.ndarray) -> bytes:
    """``values`` compressed, with the first bytes of all before their second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(values.size, values.itemsize).T)
    return CODEC.compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(CODEC.decompress(data, size * width), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _to_parts(keys: np.ndarray, parts: int, counts: np.ndarray | None = None) -> Iterator[dict]:
    """A row for each task with its share of the sorted ``keys``."""
    part = part_of(keys, parts)
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    for start, end in zip(edges, edges[1:], strict=False):
        row = {"part": int(part[start]), "size": end - start, "keys": packed(np.diff(keys[start:end], prepend=np.uint64(0)))}
        yield row if counts is None else row | {"counts": packed(counts[start:end])}


def _keys_of(row: dict) -> np.ndarray:
    return np.cumsum(unpacked(row["keys"], np.uint64, row["size"]), dtype=np.uint64)


def _packed_texts(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression=TEXT_CODEC)) as stream:
        stream.write_batch(block)
    return sink.getvalue().to_pybytes()


def block_counts(keys: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, sorted, and how often each stands where ``held`` is false."""
    marked = keys << np.uint64(1)
    marked |= held
    marked = marked.ravel()
    marked.sort()
    first = np.flatnonzero(np.concatenate([[True], (marked[1:] ^ marked[:-1]) > 1]))
    trained = (marked & np.uint64(1)) == 0
    return marked[first] >> np.uint64(1), np.add.reduceat(trained, first, dtype=np.int64)


def spread(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What was ``found`` for the sorted distinct ``keys``, in the places of these."""
    order = np.argsort(keys, axis=None)
    ranked = keys.ravel()[order]
    rank = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]), dtype=np.int32)
    del ranked
    counts = np.empty(keys.size, found.dtype)
    counts[order] = found[rank]
    return counts.reshape(keys.shape)


def _asked(parts: int):
    """Send each block of texts, and its distinct n-grams to the tasks that count them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same if the task runs again.
        number = TaskContext.get().partitionId() << 32
        for block in _blocks(batches):
            tokens, lengths = _block_tokens(block)
            held = np.repeat(block.column("held_out").to_numpy(zero_copy_only=False), lengths)
            keys, counts = block_counts(ngram_keys(tokens, lengths), held)
            rows = [{"part": number % parts, "block": number, "texts": _packed_texts(block)}]
            rows += [row | {"block": number} for row in _to_parts(keys, parts, counts)]
            yield pa.RecordBatch.from_pylist(rows, SENT)
            number += 1

    return run


def _answered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the n-grams of this task and answer each block with the counts of its own."""
    asked, keys, counts = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        sent = batch.column("keys").is_valid()
        yield batch.filter(pc.invert(sent))
        for row in batch.filter(sent).to_pylist():
            keys.append(_keys_of(row))
            counts.append(unpacked(row["counts"], np.int64, row["size"]))
            asked.append((row["part"], row["block"], row["size"]))
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)
    del keys, counts
    trie = Trie.mapped(Trie.of(distinct[total > 0], total[total > 0]).to_bytes())
    found, start = trie.counts(distinct), 0
    for at in range(0, len(asked), SLICE_ROWS):
        rows = []
        for part, block, size in asked[at : at + SLICE_ROWS]:
            rows.append({"part": part, "block": block, "size": size, "counts": packed(found[place[start : start + size]])})
            start += size
        yield pa.RecordBatch.from_pylist(rows, SENT)


def _training_words(parts: int):
    """Send the distinct words of training texts to the tasks that count them, and the number of tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = word_keys(_block_tokens(batch)[0])
            rows = [{"part": 0, "size": len(words)}, *_to_parts(np.unique(words), parts)]
            yield pa.RecordBatch.from_pylist(rows, SENT)

    return run


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, words = 0, [np.zeros(0, np.uint64)]
    for batch in batches:
        for row in batch.to_pylist():
            if row["keys"] is None:
                tokens += row["size"]
            else:
                words.append(_keys_of(row))
    yield pa.RecordBatch.from_pydict({"trained": [tokens], "distinct": [len(np.unique(np.concatenate(words)))]})


class Sizes:
    """Tokens and distinct words of the training texts."""

    def __init__(self, rows: DataFrame, parts: int):
        sent = rows.where(~F.col("held_out")).mapInArrow(_training_words(parts), SENT_DDL)
        words = sent.repartitionById(parts, F.col("part").cast("int")).mapInArrow(_distinct_words, "trained long, distinct long")
        sums = words.agg(F.sum("trained").alias("trained"), F.sum("distinct").alias("distinct")).first()
        self.trained, self.distinct = sums["trained"] or 0, sums["distinct"] or 0

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words with these training counts; 0 is the unknown word."""
        unknown = DISCOUNT * self.distinct / self.trained if self.trained else 1.0
        return np.where(counts > 0, (counts - DISCOUNT) / max(1, self.trained), unknown)


def chances(counts: np.ndarray, lengths: np.ndarray, sizes: Sizes) -> np.ndarray:
    """The probability of each token after the two before it.

    ``counts`` has the training counts of the word, pair and triple that end at
    each token. A context occurs as often as the word or pair that it is, and
    the start of a text as often as an end.
    """
    starts = np.cumsum(lengths) - lengths
    word, pair = (np.concatenate([[0], row[:-1]]) for row in counts[:2])
    word[starts] = pair[starts] = counts[0, -1]
    after_word = (counts[1] + WORD_WEIGHT * sizes.chance(counts[0])) / (word + WORD_WEIGHT)
    return (counts[2] + PAIR_WEIGHT * after_word) / (pair + PAIR_WEIGHT)


SCORED_DDL = "doc_id long, held_out boolean, tokens long, known long, base double, score double"


def _scored(sizes: Sizes):
    """Score the texts of each block by the counts that came back for it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, answers = {}, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["texts"] is None:
                    answers.setdefault(row["block"], []).append((row["part"], row["size"], row["counts"]))
                else:
                    texts[row["block"]] = row["texts"]
        for number, data in texts.items():
            block = pa.ipc.open_stream(data).read_next_batch()
            tokens, lengths = _block_tokens(block)
            # Tasks have rising keys, so their answers on end are those to the sorted keys.
            found = np.concatenate([unpacked(counts, np.int64, size) for _, size, counts in sorted(answers.pop(number))])
            counts, starts = spread(found, ngram_keys(tokens, lengths)), np.cumsum(lengths) - lengths
            sums = [np.add.reduceat(counts[0] > 0, starts, dtype=np.int64)]
            sums += [np.add.reduceat(np.log10(a), starts) for a in (counts[0] + 0.1, chances(counts, lengths, sizes))]
            columns = [block.column("doc_id"), block.column("held_out"), pa.array(lengths), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in SCORED_DDL.split(", ")])

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn a language model from the rows where ``held_out`` is false and score all.

    Returns per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words
    and an end token), ``n_known`` (tokens that the training texts have),
    ``train_tokens``, ``base_score`` (add-0.1 word frequencies alone) and
    ``score`` (the model), both log10 probabilities of the whole text. A word
    that training lacks is one unknown word to either. NULL and empty texts
    are their end token. Where ``held_out`` is NULL, the row is held out.

    The probabilities of all words after a context sum to one.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(True)).alias("held_out"), text_bytes())
    parts = (rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // TASK_BYTES + 1
    sizes = Sizes(rows, parts)
    asked = rows.mapInArrow(_asked(parts), SENT_DDL).repartitionById(parts, F.col("part").cast("int"))
    answered = asked.mapInArrow(_answered, SENT_DDL).repartition(parts, "block")
    return answered.mapInArrow(_scored(sizes), SCORED_DDL).select(
        "doc_id",
        "held_out",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(sizes.trained).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("tokens") * float(np.log10(sizes.trained + 0.1 * (sizes.distinct + 1)))).alias("base_score"),
        "score",
    )
