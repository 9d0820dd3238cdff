"""Profiling of the raw tables: counts, schema preview, missing values, keys.

Each report reads a table once with a single aggregation (one expression
per column where needed) and stacks the per-table results with
``unionByName``.
"""

from __future__ import annotations

from collections.abc import Mapping

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.exprs import count_distinct_with_null, days_between, pct
from churnscope.functions.stats import count_share
from churnscope.sources.schemas import RAW_SCHEMAS, RAW_TABLES

# Key columns whose distinct counts the report prints, in report order.
CARDINALITY_KEYS = (
    ("buyers", "customer_id"),
    ("shop_orders", "customer_id"),
    ("shop_orders", "order_id"),
    ("order_lines", "order_id"),
    ("order_payments", "order_id"),
    ("order_reviews", "order_id"),
)

# References between raw tables: (child table, column, parent table, column).
REFERENCES = (
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ordered(tables: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    known = [n for n in RAW_TABLES if n in tables]
    return [(n, tables[n]) for n in known + [n for n in tables if n not in known]]


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table as stored, repeated rows and NULLs included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows"
            )
            for name, df in _ordered(tables)
        ]
    )


def _is_missing(df: DataFrame, col: str) -> F.Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing count and share(2) per column with at least one missing value.

    A value is missing if it is NULL, or NaN in a floating column; blank
    text is not missing. One aggregation per table counts every column.
    """
    frames = []
    for name, df in _ordered(tables):
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns],
        )
        long = counts.unpivot("_rows", df.columns, "column_name", "missing_count")
        frames.append(
            long.where(F.col("missing_count") > 0).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("missing_count").cast("long").alias("missing_count"),
                pct(F.col("missing_count"), F.col("_rows"), 2).alias("missing_pct"),
            )
        )
    return _union(frames)


def table_glimpse(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Per column of each table: position, SQL type, table rows and the column's
    values in the first ``k`` rows sorted by all columns (NULL last).

    The first rows come from a bounded top-k (``orderBy().limit(k)``), which
    keeps only ``k`` rows per partition.
    """
    frames = []
    for name, df in _ordered(tables):
        order = [F.col(c).asc_nulls_last() for c in df.columns]
        top = df.orderBy(*order).limit(k).withColumn(
            "_i", F.row_number().over(Window.orderBy(*order))
        )
        cells = top.select(
            "_i",
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(pos).alias("column_position"),
                            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                            F.col(c).cast("string").alias("value"),
                        )
                        for pos, c in enumerate(df.columns, start=1)
                    ]
                )
            ).alias("_c"),
        ).select("_i", "_c.*")
        firsts = cells.groupBy("column_name", "column_position", "data_type").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_i", "value"))), lambda s: s["value"]
            ).alias("first_values")
        )
        schema_rows = df.sparkSession.createDataFrame(
            [
                (c, pos, df.schema[c].dataType.simpleString())
                for pos, c in enumerate(df.columns, start=1)
            ],
            "column_name string, column_position int, data_type string",
        )
        n_rows = df.select(F.count(F.lit(1))).scalar()
        frames.append(
            schema_rows.join(firsts, ["column_name", "column_position", "data_type"], "left").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("column_position").cast("int").alias("column_position"),
                "data_type",
                n_rows.cast("long").alias("n_rows"),
                F.coalesce("first_values", F.array().cast("array<string>")).alias("first_values"),
            )
        )
    return _union(frames)


def order_time_range(orders: DataFrame) -> DataFrame:
    """Earliest and latest purchase over every order, and the fractional days between."""
    ts = F.col("order_purchase_timestamp")
    return orders.agg(F.min(ts).alias("earliest_order"), F.max(ts).alias("latest_order")).select(
        "earliest_order",
        "latest_order",
        days_between("earliest_order", "latest_order").alias("total_days"),
    )


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Orders and share(2) per status exactly as spelled."""
    return count_share(orders, ["order_status"], 2)


def key_cardinality(
    tables: Mapping[str, DataFrame], keys: tuple[tuple[str, str], ...] = CARDINALITY_KEYS
) -> DataFrame:
    """Distinct values of key columns; NULL, if present, counts as one more."""
    return _union(
        [
            tables[t]
            .agg(count_distinct_with_null(c).cast("long").alias("distinct_values"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("key_column"), "distinct_values")
            for t, c in keys
        ]
    )


def orphan_key_report(
    tables: Mapping[str, DataFrame], references: tuple[tuple[str, str, str, str], ...] = REFERENCES
) -> DataFrame:
    """Child rows and distinct keys whose parent row is missing, per reference.

    Child and parent rows are counted together per key, so each table is read
    once and a key held by a large share of rows (a busy seller) leaves every
    task as one row.
    """
    frames = []
    for child, ccol, parent, pcol in references:
        children = tables[child].select(F.col(ccol).alias("_k"), F.lit(1).alias("_child"), F.lit(0).alias("_parent"))
        parents = tables[parent].select(F.col(pcol).alias("_k"), F.lit(0).alias("_child"), F.lit(1).alias("_parent"))
        keys = (
            children.union(parents)
            .where(F.col("_k").isNotNull())
            .groupBy("_k")
            .agg(F.sum("_child").alias("_rows"), F.max("_parent").alias("_parent"))
            .where(F.col("_rows") > 0)
        )
        orphan = F.col("_parent") == 0
        frames.append(
            keys.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count(F.when(orphan, 1)).cast("long").alias("orphan_keys"),
            ).select(
                F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "child_rows", "orphan_rows", "orphan_keys"
            )
        )
    return _union(frames)


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, extra copies and first-column values held
    by two or more rows (exact repeats included). NULL equals NULL.

    Copies are counted per distinct row, then per first-column value, so each
    table is read once."""
    frames = []
    for name, df in _ordered(tables):
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
        keys = copies.groupBy(df.columns[0]).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        n_rows = F.coalesce(F.sum("_rows"), F.lit(0))
        distinct_rows = F.coalesce(F.sum("_distinct"), F.lit(0))
        frames.append(
            keys.agg(
                n_rows.cast("long").alias("n_rows"),
                distinct_rows.cast("long").alias("distinct_rows"),
                (n_rows - distinct_rows).cast("long").alias("extra_copies"),
                F.count(F.when(F.col("_rows") >= 2, 1)).cast("long").alias("repeated_keys"),
            ).select(F.lit(name).alias("table_name"), "n_rows", "distinct_rows", "extra_copies", "repeated_keys")
        )
    return _union(frames)


# Reference SQL (DuckDB, raw tables as views) stating what the queries return.

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in RAW_TABLES
)

ORDER_TIME_RANGE_SQL = """
SELECT min(order_purchase_timestamp) AS earliest_order,
       max(order_purchase_timestamp) AS latest_order,
       date_diff('microsecond', min(order_purchase_timestamp),
                 max(order_purchase_timestamp)) / 86400000000.0 AS total_days
FROM shop_orders
"""

ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS n,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS pct
FROM shop_orders GROUP BY order_status
"""

KEY_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS key_column, "
    f"count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS distinct_values "
    f"FROM {t}"
    for t, c in CARDINALITY_KEYS
)

ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}->{p}.{pc}' AS relation,
       count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = x.{cc})) AS orphan_rows,
       count(DISTINCT x.{cc}) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{pc} = x.{cc}))
         AS orphan_keys
FROM {c} x WHERE x.{cc} IS NOT NULL"""
    for c, cc, p, pc in REFERENCES
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies,
       (SELECT count(*) FROM (SELECT {first} FROM {t} GROUP BY {first} HAVING count(*) >= 2))
         AS repeated_keys"""
    for t, first in (
        ("shop_orders", "order_id"),
        ("buyers", "customer_id"),
        ("order_lines", "order_id"),
        ("order_payments", "order_id"),
        ("order_reviews", "review_id"),
        ("products", "product_id"),
        ("sellers", "seller_id"),
        ("category_names", "product_category_name"),
    )
)

MISSING_VALUE_PROFILE_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
        f"count(*) FILTER (WHERE {f.name} IS NULL) AS missing_count, "
        f"round_even(count(*) FILTER (WHERE {f.name} IS NULL) * 100.0 / count(*), 2) AS missing_pct "
        f"FROM {t}"
        for t in RAW_TABLES
        for f in RAW_SCHEMAS[t].fields
    )
    + "\n) WHERE missing_count > 0"
)


def _glimpse_sql(t: str, k: int = 5) -> str:
    fields = RAW_SCHEMAS[t].fields
    order = ", ".join(f"{f.name} ASC NULLS LAST" for f in fields)
    top = f"(SELECT *, row_number() OVER (ORDER BY {order}) AS _i FROM {t}) WHERE _i <= {k}"
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {pos} AS column_position, "
        f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {t}) AS n_rows, "
        f"(SELECT list(CAST({f.name} AS VARCHAR) ORDER BY _i) FROM {top}) AS first_values"
        for pos, f in enumerate(fields, start=1)
    )


TABLE_GLIMPSE_SQL = "\nUNION ALL\n".join(_glimpse_sql(t) for t in RAW_TABLES)
