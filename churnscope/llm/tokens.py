"""Byte-level BPE token ids of whole texts.

The vocabulary folder holds one vocabulary in two formats: for the
``tokenizers`` library and, as byte ranks, for ``tiktoken``. Both give the
same ids; the second is several times faster, so it encodes all texts but
those that spell a special token, which only the first one recognises, and
those with a longer run of white space than it can take back its steps over.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
# How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_BLANK = 500_000
BLANK = re.compile(r"\s+")


class Encoder:
    def __init__(self, folder: str):
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` without added special tokens; none for NULL."""
        text = text or ""
        blank = len(text) >= LONGEST_BLANK and any(run.end() - run.start() >= LONGEST_BLANK for run in BLANK.finditer(text))
        if blank or any(token in text for token in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)

    def text(self, ids: np.ndarray) -> str:
        return self.full.decode(ids.tolist(), skip_special_tokens=False)


@cache
def encoder(folder: str) -> Encoder:
    """One encoder a process. ``folder`` must exist on every machine."""
    return Encoder(folder)


def vocabulary_folder(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]
