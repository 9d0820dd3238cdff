"""An n-gram trie in Elias-Fano form, memory-mapped and searched in batches."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

# Bits of an n-gram's key, and those of them that tell the n-grams of one node apart.
KEY_BITS, NUMBER_BITS = 54, 32
# Values packed or decoded at a time; a multiple of 8, so blocks end at whole bytes.
BLOCK_VALUES = 1 << 16


class EliasFano:
    """A monotone sequence of integers in about 2 + log2(largest / length) bits each.

    The low bits stand packed in ``low``. The high parts are a bit vector with
    a one at ``high part + index`` for each element; ``ones`` counts those
    before each of its words.
    """

    def __init__(self, length: int, low_bits: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.length, self.low_bits, self.low, self.high, self.ones = length, low_bits, low, high, ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        length = len(values)
        largest = int(values[-1]) if length else 0
        low_bits = max(0, (largest // max(1, length)).bit_length() - 1)
        packed = [np.zeros(0, np.uint8)]
        for start in range(0, length, BLOCK_VALUES):
            block = values[start : start + BLOCK_VALUES, None]
            bits = (block >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
            packed.append(np.packbits(bits.ravel(), bitorder="little"))
        low = cls._words(np.concatenate(packed))
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(length)
        marks = np.zeros(int(places[-1]) + 1 if length else 0, np.uint8)
        marks[places] = 1
        high = cls._words(np.packbits(marks, bitorder="little"))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high))[:-1]]).astype(np.uint32)
        return cls(length, low_bits, low, high, ones)

    @staticmethod
    def _words(data: np.ndarray) -> np.ndarray:
        """64-bit words with one to spare, so a value may cross into the next."""
        return np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)]).view(np.uint64)

    def take(self, at: np.ndarray) -> np.ndarray:
        """The elements with indexes ``at``."""
        word = np.searchsorted(self.ones, at.astype(np.uint32), side="right") - 1
        left = (at - self.ones[word]).astype(np.uint64)
        bits, place = self.high[word], np.zeros(len(at), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word around the wanted one
            count = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.uint64)
            above = left >= count
            left -= np.where(above, count, np.uint64(0))
            shift = np.where(above, np.uint64(width), np.uint64(0))
            bits, place = bits >> shift, place + shift
        high = word.astype(np.uint64) * np.uint64(64) + place - at.astype(np.uint64)
        if not self.low_bits:
            return high.astype(np.int64)
        bit = at.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        # A shift by 64 would be undefined, hence the two steps.
        low = self.low[word] >> shift | self.low[word + 1] << np.uint64(1) << (np.uint64(63) - shift)
        low &= np.uint64((1 << self.low_bits) - 1)
        return (high << np.uint64(self.low_bits) | low).astype(np.int64)

    def all(self) -> np.ndarray:
        return self.take(np.arange(self.length))

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first element that is at least each value, and whether it equals the value.

        The values are answered in rising order, so all of them together read
        the sequence once, one decoded block at a time.
        """
        order = np.argsort(values, kind="stable")
        values = values[order]
        places, equal, done = np.full(len(values), self.length), np.zeros(len(values), bool), 0
        for start in range(0, self.length, BLOCK_VALUES):
            block = self.take(np.arange(start, min(start + BLOCK_VALUES, self.length)))
            end = np.searchsorted(values, block[-1], side="right")
            at = np.searchsorted(block, values[done:end])
            places[order[done:end]] = start + at
            equal[order[done:end]] = block[at] == values[done:end]
            done = end
        return places, equal


class Children:
    """For each parent a sorted range of small numbers, as two monotone sequences.

    ``ends`` holds the pointers. The numbers of a range are stored on top of
    the last of the range before, which makes them one rising sequence.
    """

    def __init__(self, pointers: EliasFano, numbers: EliasFano):
        self.pointers, self.numbers = pointers, numbers

    @classmethod
    def of(cls, parents: np.ndarray, numbers: np.ndarray, parent_count: int) -> Children:
        pointers = np.searchsorted(parents, np.arange(parent_count + 1))
        last = np.diff(parents, append=-1) != 0
        tops = np.where(last, numbers + 1, 0)
        return cls(EliasFano.of(pointers), EliasFano.of(np.cumsum(tops) - tops + numbers))

    def find(self, parents: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Index of each number in its parent's range, or -1. A parent of -1 has none."""
        found = np.full(len(parents), -1, np.int64)
        at = np.flatnonzero((parents >= 0) & (numbers >= 0))
        if not len(at) or not self.numbers.length:
            return found
        ends = self.pointers.all()
        bases = np.where(ends > 0, self.numbers.take(np.maximum(ends - 1, 0)) + 1, 0)
        place, equal = self.numbers.successor(bases[parents[at]] + numbers[at])
        inside = equal & (place < ends[parents[at] + 1])
        found[at[inside]] = place[inside]
        return found


class Trie:
    """Counts of n-grams, by the node of their context and their number below it.

    An n-gram's key has the node before the last ``NUMBER_BITS`` bits, which
    are the number. ``arrays`` holds everything by name.
    """

    ELIAS_FANO = ("nodes", "pointers", "numbers")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        parts = [EliasFano(*arrays[f"{n}_size"].tolist(), *(arrays[f"{n}_{p}"] for p in ("low", "high", "ones"))) for n in self.ELIAS_FANO]
        self.nodes, self.children = parts[0], Children(*parts[1:])

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Trie:
        """Build from sorted distinct ``keys``."""
        nodes, numbers = cls._split(keys)
        nodes, parents = np.unique(nodes, return_inverse=True)
        children = Children.of(parents, numbers, len(nodes))
        arrays = {"counts": counts.astype(np.min_scalar_type(counts.max(initial=0)))}
        for name, part in zip(cls.ELIAS_FANO, (EliasFano.of(nodes), children.pointers, children.numbers), strict=True):
            arrays[f"{name}_size"] = np.array([part.length, part.low_bits])
            arrays |= {f"{name}_low": part.low, f"{name}_high": part.high, f"{name}_ones": part.ones}
        return cls(arrays)

    @staticmethod
    def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64)
        return keys >> NUMBER_BITS, keys & ((1 << NUMBER_BITS) - 1)

    def to_bytes(self) -> bytes:
        """All arrays on end, each at a multiple of 8 bytes, after a list of them."""
        names = [f"{name} {a.dtype.str} {len(a)}" for name, a in self.arrays.items()]
        head = "\n".join(names).encode()
        parts = [len(head).to_bytes(8, "little"), head, bytes(-len(head) % 8)]
        for array in self.arrays.values():
            parts += [array.tobytes(), bytes(-array.nbytes % 8)]
        return b"".join(parts)

    @classmethod
    def mapped(cls, data: bytes) -> Trie:
        """The trie over a mapped file, which the system pages in as searches touch it.

        The file has no name, so it goes when the process ends.
        """
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        size = int.from_bytes(view[:8], "little")
        arrays, at = {}, 8 + size + -size % 8
        for line in view[8 : 8 + size].decode().splitlines():
            name, kind, length = line.split()
            arrays[name] = np.frombuffer(view, kind, int(length), at)
            at += arrays[name].nbytes + -arrays[name].nbytes % 8
        return cls(arrays)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each n-gram, 0 for those not listed."""
        nodes, numbers = self._split(keys)
        node, listed = self.nodes.successor(nodes)
        at = self.children.find(np.where(listed, node, -1), numbers)
        found = np.zeros(len(keys), np.int64)
        found[at >= 0] = self.arrays["counts"][at[at >= 0]]
        return found
