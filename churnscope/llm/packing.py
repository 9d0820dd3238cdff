"""Packing tokenised documents into training sequences of fixed length.

Every task encodes its documents and packs them best-fit, largest first.
Nearly full sequences are final. The rest move up a tree: the underfull
sequences of several tasks meet in one and are packed again as single items,
until one task has them all or merging no longer makes fewer tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import partition_table, slices, stored
from churnscope.llm.tokens import encoder, vocabulary_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
NEARLY_FULL = 0.98
FAN_IN = 8
TASK_ROWS = 200_000
PLACED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("fill", pa.int64()),
    ]
)
PLACED_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each item, largest first, into the fullest bin that still takes it.

    Returns each item's bin and offset, and each bin's fill.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    fill: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size << size
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, capacity - room
        fill[chosen] += size
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be short."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


def document_ids(text: str | None, folder: str) -> np.ndarray:
    return np.append(encoder(folder).ids(text), np.uint32(END_OF_DOCUMENT))


def _sequence_ids(level: int, bins: np.ndarray) -> np.ndarray:
    """Numbers that no other task or level gives; the same if the task runs again."""
    return (level << 58) + (TaskContext.get().partitionId() << 34) + bins


def _encoded(folder: str, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in range(5)]
        for part in slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                ids = document_ids(text.as_py(), folder)
                for piece, (start, length) in enumerate(cuts(len(ids), capacity)):
                    crc = zlib.crc32(ids[start : start + length].astype("<u4").tobytes())
                    for column, value in zip(columns, (doc_id, piece, start, length, crc), strict=True):
                        column.append(value)
        if columns[0]:
            bins, offsets, fill = best_fit(np.array(columns[3], np.int64), capacity)
            placed = (_sequence_ids(0, bins), offsets, fill[bins])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((*columns, *placed), PLACED, strict=True)], schema=PLACED)

    return run


def _repacked(level: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = partition_table(batches)
        if table is None:
            return
        _, first, item = np.unique(table.column("sequence_id").to_numpy(), return_index=True, return_inverse=True)
        bins, offsets, fill = best_fit(table.column("fill").to_numpy()[first], capacity)
        new = (_sequence_ids(level, bins[item]), table.column("offset").to_numpy() + offsets[item], fill[bins[item]])
        for at, values in enumerate(new, 5):
            table = table.set_column(at, PLACED[at], pa.array(values))
        yield from table.combine_chunks().to_batches()

    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document, followed by an end token, in a sequence.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` and ``length``
    (in the document's ids), ``ids_crc32``, ``sequence_id``, ``offset`` and
    ``fill`` (tokens of the sequence). Documents longer than ``capacity`` are
    cut; all pieces but the first are full. A NULL or empty text is its end
    token alone. Repeated rows are packed as often as they occur.
    """
    folder = vocabulary_folder(tokenizer_dir)
    source = docs.select(F.col("doc_id").cast("long"), "text")
    packed = stored(source.mapInArrow(_encoded(folder, capacity), PLACED_DDL))
    full = F.col("fill") >= int(NEARLY_FULL * capacity)
    done, open_rows = packed.where(full), packed.where(~full)
    tasks, level = packed.rdd.getNumPartitions(), 1
    while tasks > 1:
        fewer = max(-(-tasks // FAN_IN), -(-open_rows.count() // TASK_ROWS))
        if fewer >= tasks:
            break
        packed = stored(open_rows.coalesce(fewer).mapInArrow(_repacked(level, capacity), PLACED_DDL))
        done, open_rows = done.union(packed.where(full)), packed.where(~full)
        tasks, level = fewer, level + 1
    return done.union(open_rows)


def sequence_tokens(docs: DataFrame, packed: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its token ``ids``.

    Needs distinct, non-NULL ``doc_id`` in ``docs``.
    """
    folder = vocabulary_folder(tokenizer_dir)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = part.to_pylist()
            parts = [document_ids(r["text"], folder)[r["start"] : r["start"] + r["length"]] for r in rows]
            yield pa.RecordBatch.from_pydict(
                {
                    "sequence_id": part.column("sequence_id"),
                    "offset": part.column("offset"),
                    "ids": pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())),
                }
            )

    rows = docs.select("doc_id", "text").join(packed.select("doc_id", "start", "length", "sequence_id", "offset"), "doc_id")
    rows = rows.select("text", "start", "length", "sequence_id", "offset")
    pieces = rows.mapInArrow(run, "sequence_id long, offset long, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
