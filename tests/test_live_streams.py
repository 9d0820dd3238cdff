"""Streams whose rows come late: churn alerts that are raised and withdrawn, and
the order fact built from four streams at once."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd

from churnscope.operators import fact
from churnscope.sources.schemas import RAW_SCHEMAS
from churnscope.sources.tables import read_fact_inputs
from churnscope.streaming.churn import (
    STREAM_CHURN_ALERTS_SQL,
    active_spells,
    churn_alert_stream,
    churn_alerts_state,
    merged_spells,
    silences,
    spells_of,
    start_churn_alerts,
)
from churnscope.streaming.live_fact import live_fact_state, live_fact_stream, start_live_fact
from churnscope.streaming.orders import read_stream
from churnscope.streaming.sinks import drain
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_root, duck_over
from tests.test_streaming import write_slices


def test_spells_do_not_depend_on_the_order_of_purchases():
    draw = np.random.default_rng(1)
    for _ in range(200):
        times = draw.integers(0, 400, draw.integers(1, 30))
        whole = active_spells(times, [], 20)
        found = []
        for part in np.array_split(draw.permutation(times), 4):
            found = active_spells(part, found, 20) if len(part) else found
        assert found == whole
        ends = sorted(set(times.tolist()))
        assert [last for _, last in whole[:-1]] == [a for a, b in zip(ends, ends[1:], strict=False) if b - a > 20]


def test_persons_of_a_group_keep_their_own_spells():
    draw = np.random.default_rng(2)
    people, times = draw.choice(np.array(["ann", "bob", "cy", None], object), 300), draw.integers(0, 4000, 300)
    half = merged_spells(spells_of(people[:200], times[:200], times[:200], False), 50).assign(kept=True)
    found = merged_spells(pd.concat([half, spells_of(people[200:], times[200:], times[200:], False)]), 50)
    listed = silences(found, 4000, 50).set_index("customer_unique_id")
    assert len(listed) == 4
    for person in ("ann", "bob", "cy", None):
        own = np.array([p == person for p in people])
        spells = active_spells(times[own], [], 50)
        rows = found[found["customer_unique_id"].isna() if person is None else found["customer_unique_id"] == person]
        assert list(zip(rows["first"], rows["last"], strict=True)) == spells
        before = active_spells(times[:200][own[:200]], [], 50)
        assert rows["kept"].tolist() == [spell in before for spell in spells]
        row = listed[listed.index.isna()].iloc[0] if person is None else listed.loc[person]
        ended = [(a[1], b[0]) for a, b in zip(spells, spells[1:], strict=False)]
        assert list(zip(row["last_orders"], row["returns"], strict=True)) == ended + [(spells[-1][1], None)] * (spells[-1][1] < 3950)


def test_alerts_come_and_go_with_late_orders(spark, tmp_path):
    feed, state, progress = (str(tmp_path / name) for name in ("feed", "state", "progress"))
    buyers = spark.createDataFrame([(f"c{i}", "ann" if i < 10 else "bob") for i in range(20)], "customer_id string, customer_unique_id string")
    start = dt.datetime(2020, 1, 1)
    half_year = dt.timedelta(days=180)

    def arrive(*orders):
        """Let some made-up orders arrive, run the stream from where it stopped, and return all alerts."""
        rows = [(f"{record}-{at}", record, status, at) for record, at, status in orders]
        frame = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz")
        others = [f for f in RAW_SCHEMAS["shop_orders"].fields if f.name not in frame.columns]
        frame.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in others]).write.mode("append").parquet(feed)
        drain(start_churn_alerts(churn_alert_stream(read_stream(spark, feed, "shop_orders"), buyers), state, progress))
        return {(r["customer_unique_id"], r["last_order"], r["returned_at"]) for r in churn_alerts_state(spark, state).collect()}

    assert arrive(("c1", start, "delivered")) == set()
    # Bob's order moves the clock to exactly half a year: not churned yet.
    assert arrive(("c11", start + half_year, "delivered"), ("c12", start + 3 * half_year, "canceled")) == set()
    later = start + half_year + dt.timedelta(microseconds=1)
    assert arrive(("c12", later, "delivered")) == {("ann", start, None)}
    # A late order of Ann's takes the alert back.
    assert arrive(("c2", start + dt.timedelta(days=9), "delivered")) == set()
    # An unknown buyer moves the clock; Ann and Bob fall silent, then Ann returns.
    far = start + dt.timedelta(days=900)
    silent = start + dt.timedelta(days=9)
    assert arrive(("unknown", far, "delivered")) == {("ann", silent, None), ("bob", later, None)}
    back = start + dt.timedelta(days=400)
    assert arrive(("c3", back, "delivered")) == {("ann", silent, back), ("ann", back, None), ("bob", later, None)}


def test_alerts_of_shuffled_orders_match_the_reference(spark, tmp_path):
    folder = os.path.join(data_root(), "odd")
    tables = read_fact_inputs(spark, folder)
    feed, state, progress = (str(tmp_path / name) for name in ("feed", "state", "progress"))
    write_slices(tables["shop_orders"].orderBy("order_id"), feed, 4)
    drain(start_churn_alerts(churn_alert_stream(read_stream(spark, feed, "shop_orders"), tables["buyers"]), state, progress))
    columns, found = rows_of_spark(churn_alerts_state(spark, state))
    assert_same_rows(columns, found, rows_of_duck(duck_over(folder), STREAM_CHURN_ALERTS_SQL, columns))


def test_fact_of_four_streams_equals_the_batch_fact(spark, tmp_path):
    tables = read_fact_inputs(spark, os.path.join(data_root(), "odd"))
    streams = {}
    # Reviews and payments in their own orders, so that many come before or long after their order.
    for name, order in (("shop_orders", "order_id"), ("order_lines", "product_id"), ("order_payments", "payment_value"), ("order_reviews", "review_id")):
        write_slices(tables[name].orderBy(order), str(tmp_path / name), 3)
        streams[name] = read_stream(spark, str(tmp_path / name), name)
    facts = live_fact_stream(streams["shop_orders"], tables["buyers"], *list(streams.values())[1:])
    drain(start_live_fact(facts, str(tmp_path / "state"), str(tmp_path / "progress")))
    found = live_fact_state(spark, str(tmp_path / "state"))
    want = fact.order_fact_from(tables)
    assert found.dtypes == want.dtypes
    assert_same_rows(want.columns, rows_of_spark(found)[1], rows_of_spark(want)[1])
