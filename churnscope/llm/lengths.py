"""How many tokens a corpus holds under every context limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.batches import slices, stored
from churnscope.llm.tokens import encoder, vocabulary_folder

# Lengths whose sums are added up in one task before the blocks' own sums.
BLOCK_LENGTHS = 1024


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``length`` (encoded tokens) and ``documents``, exactly, for each length that occurs."""
    folder = vocabulary_folder(tokenizer_dir)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        for part in slices(batches):
            for text in part.column("text"):
                length = len(encoder(folder).ids(text.as_py()))
                counts[length] = counts.get(length, 0) + 1
        lengths = np.array(sorted(counts), np.int64)
        documents = np.array([counts[n] for n in lengths.tolist()], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(documents)], ["length", "documents"])

    parts = docs.select("text").mapInArrow(run, "length long, documents long")
    return parts.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length would mean as context limit, from suffix sums.

    A row per ``length`` of the histogram: ``documents`` of that length,
    ``longer_documents`` and their ``longer_tokens``, ``fitting_share`` (of
    documents no longer than it, so the first row at or above q is the q
    quantile), ``total_tokens`` of the corpus and ``truncated_tokens``, what
    is left of them if every text is cut at this length. A limit ``n`` between
    two rows keeps ``total_tokens - longer_tokens + n * longer_documents`` of
    the row below it. No rows for an empty table.
    """
    histogram = stored(histogram.withColumn("block", F.floor(F.col("length") / BLOCK_LENGTHS)))
    tokens = F.col("length") * F.col("documents")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum(tokens).alias("block_tokens"))
    # A row for each block: a text of a billion tokens makes a million at most.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        *(F.coalesce(F.sum(f"block_{n}").over(above), F.lit(0)).alias(f"above_{n}") for n in ("documents", "tokens")),
        *(F.sum(f"block_{n}").over(every).alias(f"total_{n}") for n in ("documents", "tokens")),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    rows = histogram.join(blocks, "block").select(
        "length",
        "documents",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("above_documents")).alias("longer_documents"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("above_tokens")).alias("longer_tokens"),
        "total_documents",
        "total_tokens",
    )
    return rows.select(
        "length",
        "documents",
        "longer_documents",
        "longer_tokens",
        (1 - F.col("longer_documents") / F.col("total_documents")).alias("fitting_share"),
        "total_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents")).alias("truncated_tokens"),
    )
