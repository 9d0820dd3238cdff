"""Ingest with quarantine, and reading CSV exports by column name."""

from __future__ import annotations

import datetime as dt
import os

from churnscope.plans.ingest import ingest_raw_tables, ingest_table, ingest_counts, loaded_table, quarantined_rows
from churnscope.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from churnscope.sources.tables import read_table
from tests.conftest import data_root


def test_quarantine_rules_and_rerun(spark, tmp_path):
    out = str(tmp_path / "out")
    when = dt.datetime(2018, 1, 1)
    # Made-up review rows: a NULL key, scores outside 1 to 5 and a NULL score.
    rows = [
        ("r1", "o1", 5, None, None, when, when),
        (None, "o2", 4, None, None, when, when),
        ("r3", None, 4, None, None, when, when),
        ("r4", "o4", 0, None, None, when, when),
        ("r5", "o5", 6, None, None, when, when),
        ("r6", "o6", None, None, None, when, when),
        ("r1", "o1", 5, None, None, when, when),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    for _ in range(2):
        ingest_table(df, "order_reviews", out)
        counts = ingest_counts(spark, out, ["order_reviews"]).collect()[0]
        assert (counts.rows_read, counts.rows_loaded, counts.rows_quarantined) == (7, 2, 5)
    loaded = loaded_table(spark, out, "order_reviews")
    assert loaded.columns == [f.name for f in RAW_SCHEMAS["order_reviews"].fields]
    assert sorted(r.review_id for r in loaded.collect()) == ["r1", "r1"]
    reasons = sorted(r.quarantine_reason for r in quarantined_rows(spark, out, ["order_reviews"]).collect())
    assert reasons == [
        "missing order_id",
        "missing review_id",
        "review_score outside 1 to 5",
        "review_score outside 1 to 5",
        "review_score outside 1 to 5",
    ]


def test_empty_table_and_separate_quarantine(spark, tmp_path):
    out, schema = str(tmp_path / "out"), RAW_SCHEMAS["sellers"]
    ingest_table(spark.createDataFrame([], schema), "sellers", out)
    assert tuple(ingest_counts(spark, out, ["sellers"]).first()) == ("sellers", 0, 0, 0)
    rows = [{f.name: None for f in schema.fields}, {f.name: None for f in schema.fields} | {"seller_id": "s1"}]
    ingest_table(spark.createDataFrame([tuple(r.values()) for r in rows], schema), "sellers", out)
    assert [r.seller_id for r in spark.read.parquet(out + "/raw/sellers").collect()] == ["s1"]
    bad, = spark.read.parquet(out + "/quarantine/sellers").collect()
    assert (bad.table_name, bad.quarantine_reason) == ("sellers", "missing seller_id")


def test_ingest_of_generated_tables_keeps_every_row(spark, tmp_path):
    data_dir = os.path.join(data_root(), "odd")
    counts = {r.table_name: r for r in ingest_raw_tables(spark, data_dir, str(tmp_path / "out")).collect()}
    assert list(counts) == list(RAW_TABLES)
    for name in RAW_TABLES:
        n = read_table(spark, data_dir, name).count()
        assert counts[name].rows_read == n
        assert counts[name].rows_loaded + counts[name].rows_quarantined == n


def test_csv_export_is_read_by_name(spark, tmp_path):
    path = tmp_path / "category_names.csv"
    # Made-up export: columns out of order, an extra column, a quoted newline,
    # a doubled quote, an empty field and NA.
    path.write_text(
        'extra,product_category_name_english,product_category_name\n'
        'x,"bed, bath","cama_mesa"\n'
        'y,"line one\nline two","texto"\n'
        'z,"say ""hi""",aspas\n'
        'w,,vazio\n'
        'v,NA,ausente\n'
    )
    df = read_table(spark, str(tmp_path), "category_names", fmt="csv")
    assert df.columns == ["product_category_name", "product_category_name_english"]
    got = {r.product_category_name: r.product_category_name_english for r in df.collect()}
    assert got == {
        "cama_mesa": "bed, bath",
        "texto": "line one\nline two",
        "aspas": 'say "hi"',
        "vazio": None,
        "ausente": None,
    }


def test_missing_parquet_column_reads_as_null(spark, tmp_path):
    folder = tmp_path / "t"
    spark.createDataFrame([("s1", 123)], "seller_id string, seller_zip_code_prefix int").write.parquet(
        str(folder / "sellers.parquet")
    )
    row = read_table(spark, str(folder), "sellers").collect()[0]
    assert row.seller_id == "s1" and row.seller_zip_code_prefix == 123 and row.seller_state is None


def test_order_fact_from_csv_exports_equals_parquet(spark, tmp_path):
    from churnscope.operators.fact import order_fact_from
    from churnscope.sources.schemas import FACT_INPUTS
    from churnscope.sources.tables import read_fact_inputs
    from tests.compare import assert_same_rows, rows_of_spark

    data_dir = os.path.join(data_root(), "odd")
    csv_dir = tmp_path / "csv"
    for name in FACT_INPUTS:
        df = read_table(spark, data_dir, name)
        # Columns reversed: the reader must bind them by name.
        (
            df.select(*reversed(df.columns))
            .write.option("header", True)
            .option("escape", '"')
            .option("nullValue", "NA")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .csv(str(csv_dir / f"{name}.csv"))
        )
    cols, got = rows_of_spark(order_fact_from(read_fact_inputs(spark, str(csv_dir), fmt="csv")))
    _, want = rows_of_spark(order_fact_from(read_fact_inputs(spark, data_dir)).select(*cols))
    assert_same_rows(cols, got, want)
