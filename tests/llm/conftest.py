"""Small tables for the corpus operators, with odd rows among them."""

from __future__ import annotations

import random

import pytest

from tests import conftest as shared

spark = shared.spark

WORDS = ("river stone carries light over quiet fields while seven birds follow the slow grey boat towards "
         "evening and nobody asks why the old bridge still hums when rain begins to fall on iron rails").split()


def prose(seed: int, words: int = 120) -> str:
    """Invented text: the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (draw.choice("aeiou") if draw.random() < 0.4 else "") for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, numbered from 0, with columns whose names could clash."""

    def make(texts, sources=None):
        rows = [
            (i, text, "en", sources[i] if sources else "web", None, "x", i % 3, 1.0)
            for i, text in enumerate(texts)
        ]
        schema = "doc_id long, text string, lang string, source string, n_chars long, row string, count int, rate double"
        return spark.createDataFrame(rows, schema)

    return make
