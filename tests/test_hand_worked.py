"""Repurchase and service results on small made-up tables, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from churnscope.operators import churn, customers, profile, repurchase, service

START = dt.datetime(2020, 1, 1, 12)


def day(number: float) -> dt.datetime:
    return START + dt.timedelta(days=number)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def purchases(spark):
    bought = [
        ("toys", "A", 0), ("toys", "A", 10), ("books", "A", 10), ("toys", "A", 30),
        ("toys", "B", 5),
        ("books", "C", 1), (None, "C", 4), ("books", "C", 9),
    ]
    return spark.createDataFrame([(c, p, day(d)) for c, p, d in bought], "category string, customer_unique_id string, order_purchase_timestamp timestamp_ntz")


@pytest.fixture(scope="module")
def fact(spark):
    """Two orders of C, and two of nobody known, are placed at the same moment."""
    orders = [
        ("a1", "A", 0, "SP"), ("a2", "A", 10, "RJ"), ("a3", "A", 30, "SP"),
        ("b1", "B", 5, "sp"),
        ("c1", "C", 1, "SP"), ("c2", "C", 9, "SP"), ("c3", "C", 9, None),
        ("n1", None, 2, "RJ"), ("n2", None, 2, "SP"),
    ]
    return spark.createDataFrame(
        [(o, p, day(d), s) for o, p, d, s in orders],
        "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz, customer_state string",
    )


def test_category_repurchase(purchases):
    assert rows(repurchase.category_repurchase(purchases)) == {
        ("toys", 2, 1, 50.0, 15.0),  # A after 10 and after 20 days
        ("books", 2, 1, 50.0, 8.0),
        (None, 1, 0, 0.0, None),
    }


def test_next_order_categories(purchases):
    assert rows(repurchase.next_order_categories(purchases)) == {
        ("toys", "toys", 1, 100.0),
        ("toys", "books", 1, 100.0),
        ("books", "toys", 1, 50.0),
        ("books", None, 1, 50.0),
        (None, "books", 1, 100.0),
    }


def test_repurchase_survival(fact):
    # B is watched for 25 days and the unknown person for 28; neither returns.
    assert rows(repurchase.repurchase_survival(fact)) == {(8, 4, 1, 0.25), (10, 3, 1, 0.5)}


def test_repeat_gaps(fact):
    found = sorted(rows(customers.repeat_gap_distribution(fact)))
    assert [r[:2] for r in found] == [(8, 1), (10, 1), (20, 1)]
    assert [r[2] for r in found] == pytest.approx([1 / 3, 2 / 3, 1])


def test_churn_by_state_of_the_latest_order(spark, fact):
    labels = spark.createDataFrame([("A", "Retained"), ("B", "Churned"), ("C", "Churned"), (None, "Churned")], "customer_unique_id string, churn_label string")
    assert rows(churn.churn_by_state(labels, fact)) == {
        ("SP", "Retained", 1, 50.0),
        ("SP", "Churned", 1, 50.0),
        ("sp", "Churned", 1, 100.0),
        (None, "Churned", 1, 100.0),
    }


def test_post_purchase_mails(spark, fact):
    more = spark.createDataFrame([("d1", "D", day(0), None), ("d2", "D", day(2), None)], fact.schema)
    found = rows(repurchase.post_purchase_mails(fact.unionByName(more), ((3, "first"), (8, "last"))).select("order_id", "email_day", "send_date"))
    first = {"a1": 4, "a2": 14, "b1": 9, "c1": 5, "c2": 13, "c3": 13, "d1": 4, "d2": 6}
    # D had bought again by then. C did so on the very day, which is too late to hold the mail back.
    last = {"a1": 9, "a2": 19, "b1": 14, "c1": 10, "c2": 18, "c3": 18, "d2": 11}
    want = {(o, 3, dt.date(2020, 1, d)) for o, d in first.items()} | {(o, 8, dt.date(2020, 1, d)) for o, d in last.items()}
    assert found == want


def test_payment_reconciliation(spark):
    orders = spark.createDataFrame([("o1", 10.0), ("o2", 10.0), ("o3", 10.01), ("o4", None), ("o5", 3.0)], "order_id string, order_value double")
    paid = [("o1", 1, "4.00"), ("o1", 2, "6.00"), ("o2", 1, "10.00"), ("o2", 1, "10.00"), ("o3", 1, "10.00"), ("o4", 1, "5.00")]
    payments = spark.createDataFrame(paid, "order_id string, payment_sequential int, payment_value string")
    found = service.payment_reconciliation(orders, payments.selectExpr("order_id", "payment_sequential", "CAST(payment_value AS DECIMAL(12, 2)) AS payment_value"))
    assert rows(found) == {("o3", 10.01, 10.0, -0.01), ("o4", None, 5.0, None), ("o5", 3.0, None, None)}


def test_complaint_words(spark):
    reviews = [
        ("r1", "o1", 1, "Broken, BROKEN late"),
        ("r2", "o2", 2, "late"),
        ("r3", "o3", 5, "great but late"),
        ("r3", "o3", 5, "great but late"),
        ("r4", "o4", 3, "late"),
        ("r5", "o5", 4, None),
    ]
    found = service.complaint_words(spark.createDataFrame(reviews, "review_id string, order_id string, review_score int, review_comment_message string"))
    assert rows(found.where("word <> 'but'")) == {("broken", 1, 0, None), ("late", 2, 1, 1.0), ("great", 0, 1, 0.0)}


def test_seller_scorecard(spark):
    lines = [("s1", "o1", 10.0), ("s1", "o1", 5.0), ("s2", "o1", 1.0), ("s1", "o2", 20.0), ("s3", "not delivered", 9.0)]
    orders = spark.createDataFrame([("o1", "A", True, 4), ("o2", None, None, None)], "order_id string, customer_unique_id string, is_late boolean, review_score int")
    people = spark.createDataFrame([("A", 1), (None, 0)], "customer_unique_id string, churned int")
    found = service.seller_scorecard(
        orders,
        people,
        spark.createDataFrame(lines, "seller_id string, order_id string, price double"),
        spark.createDataFrame([("s1", "SP"), ("s3", "RJ")], "seller_id string, seller_state string"),
    )
    assert rows(found) == {("s1", "SP", 2, 35.0, 100.0, 4.0, 2, 50.0), ("s2", None, 1, 1.0, 100.0, 4.0, 1, 100.0)}


def test_duplicate_rows(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1), ("b", 1)], "seller_id string, n int")
    assert rows(profile.duplicate_row_report({"sellers": table})) == {("sellers", 6, 4, 2, 2)}
