"""Reading the raw tables by their declared schema.

Columns are bound by name, never by position: extra columns in a file are
ignored and declared columns a file lacks come back as typed NULLs. Parquet
is the default format; headered CSV exports (quoted newlines, doubled
quotes, ``NA`` for missing) are read as text and cast by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.schemas import FACT_INPUTS, RAW_SCHEMAS, RAW_TABLES


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared schema of table ``name`` by column name."""
    schema = RAW_SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{'csv' if fmt == 'csv' else 'parquet'}"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw file or folder as stored, without conforming it."""
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", "NA")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False)
            .csv(path)
        )
    return spark.read.parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet columns are matched by name, so giving the reader the declared
    schema binds columns by name without inferring anything from the files
    (no footer pass at planning time); missing columns read as NULL and
    extra ones are never read. CSV is read as text and cast by name.
    """
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    return conform(read_raw(spark, path, fmt), name)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = RAW_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read several raw tables into a name -> DataFrame mapping (lazily)."""
    return {name: read_table(spark, data_dir, name, fmt) for name in names}


def read_fact_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five tables the order fact is built from."""
    return read_tables(spark, data_dir, FACT_INPUTS, fmt)
