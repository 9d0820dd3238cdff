"""Working through Arrow batches of whole texts in small slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.session import checkpoint_dir

# Rows turned into Python objects at a time. Texts of a slice are freed before
# the next, so a batch of long documents costs its Arrow buffers only once.
SLICE_ROWS = 256
# A file has fewer rows than 2 to this power.
FILE_ROW_BITS = 40


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def partition_table(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition, or None without any."""
    found = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(found) if found else None


def text_bytes() -> Column:
    """The ``text`` column as UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Later jobs read the files, so a lost executor costs nothing but a re-read.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_row_number(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet files, with a ``row_number`` that no other row has.

    It is made of the row's file and place in it, so every read gives the same.
    """
    rows = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place"))
    files = sorted(r["row_file"] for r in rows.select("row_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "file_number long, row_file string")
    number = F.shiftleft("file_number", FILE_ROW_BITS) + F.col("row_place")
    return rows.join(F.broadcast(numbers), "row_file").select(*docs.columns, number.alias("row_number"))


def by_row(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``row_number`` in place of ``doc_id``."""
    return rows.withColumn("doc_id", F.col("row_number"))


def one_of_each(rows: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """Exactly one row of each group: that with the largest or smallest ``doc_id``.

    ``groups`` has the ``group`` of each ``row_number``. A row without an id
    stays only if its whole group has none.
    """
    place = F.struct(F.col("doc_id").isNotNull() if largest else F.col("doc_id").isNull(), "doc_id", "row_number")
    ids = groups.join(rows.select("row_number", "doc_id"), "row_number")
    chosen = ids.groupBy("group").agg((F.max if largest else F.min)(place).alias("kept")).select("kept.row_number")
    return rows.join(stored(chosen), "row_number", "left_semi").drop("row_number")
