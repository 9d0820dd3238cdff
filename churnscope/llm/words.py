"""Words of whole texts as numbers, found for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD, SPACE, BREAK = 0, 1, 2
# Text that is split at a time; a longer single text is still split as a whole.
BLOCK_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_kinds(spaces: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: part of a word, between words, or a break that no phrase crosses."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(spaces)] = SPACE
    kinds[list(breaks)] = BREAK
    return kinds


class Words(NamedTuple):
    """All words of some texts in order, with ``A`` to ``Z`` in lower case."""

    codes: np.ndarray  # places in the vocabulary
    vocabulary: pa.Array
    rows: np.ndarray  # the text that each word is of
    runs: np.ndarray  # equal for words of one text without a break between them
    starts: np.ndarray  # first byte in all texts laid end to end
    ends: np.ndarray


def split_words(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts``, given as UTF-8 bytes without NULLs."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = kinds[data]
    inside = kind == WORD
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    if len(data):
        first, last = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
        begins[first] = inside[first]
        finishes[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    breaks = np.cumsum(kind == BREAK, dtype=np.int32)[starts]
    new_run = np.ones(len(starts), bool)
    new_run[1:] = (np.diff(breaks) != 0) | (np.diff(rows) != 0)
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = LOWER[data[inside]]
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(letters)])
    found = found.dictionary_encode()
    return Words(found.indices.to_numpy(), found.dictionary, rows, np.cumsum(new_run), starts, ends)


def text_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows again, in runs that hold about ``block_bytes`` of the column ``text``."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch.column("text").cast(pa.large_binary()).buffers()[1], np.int64)[: batch.num_rows + 1])
        block = np.cumsum(sizes) // block_bytes
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
