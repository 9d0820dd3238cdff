"""Ready-made corpus jobs: functions of a session and a folder of tables.

Each reads ``documents``, ``labels`` or ``embeddings`` whole and returns the
operator's full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import exact, language, leaks, lengths, mixing, packing, phrases, pivots, quality, scoring, simhash


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(folds: int) -> Column:
    """A fixed fold of each document, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have identical text, and the one of each group that stays."""
    found = exact.exact_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four of five folds."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(True))
    found = language.identify(docs, language.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from the labels of two of three folds."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(True))
    found = quality.score_quality(docs, quality.fit(docs, read(spark, data_dir, "labels"), ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that nearly coincide."""
    return pivots.near_vectors(read(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with sources repeated or thinned to tempered shares, shuffled."""
    return mixing.mix_sources(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    found = simhash.simhash_groups(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of the corpus for each context limit."""
    return lengths.context_limits(lengths.length_histogram(read(spark, data_dir, "documents")))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of nine of ten folds."""
    return scoring.score_texts(read(spark, data_dir, "documents"), fold(10) == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    found = leaks.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    n_items = F.size("items").cast("long")
    return found.select(
        "doc_id", "n_words", "n_hit", n_items.alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that hold together most."""
    found = phrases.collocations(read(spark, data_dir, "documents"))
    found = phrases.leading(found, "lang", [F.desc("score"), F.desc("n"), F.asc("phrase")])
    return found.select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("n").alias("a"),
        F.col("left_n").alias("l"),
        F.col("right_n").alias("r"),
        F.col("total").alias("n"),
        "score",
    )
