"""Hashed byte n-grams of whole texts, as features for linear models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of a long text hashed at a time.
BLOCK_BYTES = 1 << 20


def hashed_ngrams(text: bytes, sizes: range, bits: int) -> Iterator[np.ndarray]:
    """The n-grams of every size in ``sizes``, hashed into ``2 ** bits`` buckets.

    Yields arrays that together hold each n-gram of ``text`` once per place.
    """
    data = np.frombuffer(text, np.uint8)
    longest = sizes[-1]
    for start in range(0, len(data), BLOCK_BYTES):
        # Each block also sees the next few bytes, for n-grams that begin in it.
        block = data[start : start + BLOCK_BYTES + longest - 1].astype(np.uint32)
        begins = min(BLOCK_BYTES, len(data) - start)
        rolled = np.full(len(block), 2_166_136_261, np.uint32)
        for size in range(1, longest + 1):
            if len(block) < size:
                break
            rolled = (rolled[: len(block) - size + 1] ^ block[size - 1 :]) * np.uint32(16_777_619)
            if size in sizes:
                mixed = (rolled[:begins] ^ (rolled[:begins] >> np.uint32(15))) * np.uint32(2_654_435_761)
                yield (mixed >> np.uint32(32 - bits)).astype(np.int32)
