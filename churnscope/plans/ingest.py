"""Raw ingest: load the eight tables by declared schema and quarantine bad rows.

A row is quarantined when a key column is NULL, or when a review score lies
outside 1 to 5 (NULL included). Loaded rows go to ``<out>/raw/<table>`` with
the declared columns only, quarantined ones to ``<out>/quarantine/<table>``
with their table's name and the reason in front. The load check counts what
was written. Writes replace earlier output, so a rerun on the same input
stores and reports the same rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from churnscope.sources.schemas import KEY_COLUMNS, RAW_SCHEMAS, RAW_TABLES
from churnscope.sources.tables import read_table
from churnscope.sources.versions import new_version


def quarantine_reason(name: str) -> F.Column:
    """Why a row of table ``name`` is quarantined, or NULL when it loads."""
    reason = None
    for key in KEY_COLUMNS[name]:
        cond = F.col(key).isNull()
        text = F.lit(f"missing {key}")
        reason = F.when(cond, text) if reason is None else reason.when(cond, text)
    if name == "order_reviews":
        score = F.col("review_score")
        reason = reason.when(
            score.isNull() | (score < 1) | (score > 5), F.lit("review_score outside 1 to 5")
        )
    return reason


def ingest_table(df: DataFrame, name: str, out_dir: str) -> int:
    """Write one conformed table's rows split into loaded and quarantined; returns the rows read."""
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    loaded = counted.where(quarantine_reason(name).isNull())
    loaded.write.mode("overwrite").parquet(table_dir(out_dir, name))
    tagged = df.select(F.lit(name).alias("table_name"), quarantine_reason(name).alias("quarantine_reason"), *df.columns)
    tagged.where("quarantine_reason IS NOT NULL").write.mode("overwrite").parquet(quarantine_dir(out_dir, name))
    return seen.get.get("rows", 0)


def table_dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/raw/{name}"


def quarantine_dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/quarantine/{name}"


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The loaded rows of an ingested table."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_dir(out_dir, name))


def quarantined_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The quarantined rows of a table, with ``table_name`` and ``quarantine_reason``."""
    added = [StructField(column, StringType()) for column in ("table_name", "quarantine_reason")]
    return spark.read.schema(StructType(added + RAW_SCHEMAS[name].fields)).parquet(quarantine_dir(out_dir, name))


def quarantined_rows(spark: SparkSession, out_dir: str, names=RAW_TABLES) -> DataFrame:
    """Quarantined rows of every table: table name, reason and the row as JSON."""
    frames = []
    for name in names:
        row = F.struct(*[f.name for f in RAW_SCHEMAS[name].fields])
        frames.append(
            quarantined_table(spark, out_dir, name).select(
                "table_name", "quarantine_reason", F.to_json(row, {"ignoreNullFields": "false"}).alias("row_json")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_counts(spark: SparkSession, out_dir: str, names=RAW_TABLES) -> DataFrame:
    """Rows read, loaded and quarantined per table, counted from the stored output."""
    frames = []
    for name in names:
        count = F.count(F.lit(1))
        loaded = loaded_table(spark, out_dir, name).agg(count).scalar()
        quarantined = quarantined_table(spark, out_dir, name).agg(count).scalar()
        frames.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                (loaded + quarantined).alias("rows_read"),
                loaded.alias("rows_loaded"),
                quarantined.alias("rows_quarantined"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_raw_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    fmt: str = "parquet",
    names=RAW_TABLES,
    parallel: int = 8,
) -> DataFrame:
    """Ingest every raw table under ``data_dir`` into ``out_dir`` and report counts.

    The tables are independent, so their jobs are submitted from a few
    driver threads and run side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [
            pool.submit(ingest_table, read_table(spark, data_dir, name, fmt), name, out_dir)
            for name in names
        ]
        read = {name: f.result() for name, f in zip(names, futures, strict=True)}
    counts = ingest_counts(spark, out_dir, names)
    for row in counts.collect():
        if row["rows_read"] != read[row["table_name"]]:
            raise RuntimeError(f"{row['table_name']}: read {read[row['table_name']]} rows, stored {row['rows_read']}")
    return counts


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest as the new current version under the session's shared storage."""
    with new_version(spark, "raw_ingest") as folder:
        return ingest_raw_tables(spark, data_dir, folder)


# Reference SQL (DuckDB, raw tables as views) stating what the load check returns.


def _quarantine_condition(name: str) -> str:
    conds = [f"{key} IS NULL" for key in KEY_COLUMNS[name]]
    if name == "order_reviews":
        conds.append("review_score IS NULL OR review_score NOT BETWEEN 1 AND 5")
    return " OR ".join(conds)


RAW_INGEST_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT coalesce({_quarantine_condition(name)}, false)) AS rows_loaded,
       count(*) FILTER (WHERE coalesce({_quarantine_condition(name)}, false)) AS rows_quarantined
FROM {name}"""
    for name in RAW_TABLES
)
