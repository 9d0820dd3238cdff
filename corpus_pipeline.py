"""From raw documents to packed training sequences, one stage after another.

Each stage takes all documents that its predecessor kept, as Parquet, and
returns those it keeps with their columns unchanged; the last one returns
where each piece of a document stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import exact, language, mixing, packing, simhash
from churnscope.llm.batches import by_row, one_of_each, stored, with_row_number
from churnscope.llm.queries import read
from churnscope.session import fresh_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus labels."""
    rows = with_row_number(docs)
    found = language.identify(by_row(rows), language.fit(docs, F.lit(True)))
    rejected = stored(found.where("rejected").select(F.col("doc_id").alias("row_number")))
    return rows.join(rejected, "row_number", "left_anti").drop("row_number")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each identical text."""
    rows = with_row_number(docs)
    groups = exact.exact_duplicates(by_row(rows)).selectExpr("doc_id AS row_number", "keep_id AS group")
    return one_of_each(rows, groups, largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    rows = with_row_number(docs)
    groups = simhash.simhash_groups(by_row(rows)).selectExpr("doc_id AS row_number", "component_id AS group")
    return one_of_each(rows, groups, largest=False)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that no source dominates, and shuffle them."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    Every stage's result is written to the shared work folder and read again,
    so a later failure repeats no earlier stage's work within the run.
    """
    docs = read(spark, sf_dir, "documents")
    work = fresh_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
