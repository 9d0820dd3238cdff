"""A hand-worked set of raw tables with NULLs, ties and boundary cases.

All rows are made up for the tests. Each order has its own customer record;
persons A to E have delivered orders, F only a canceled one.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnscope.sources.schemas import RAW_SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


# order, record, status, purchased, delivered, estimated
ORDERS = [
    ("o1", "c1", "delivered", "2017-01-31 12:00", "2017-02-08 00:00", "2017-02-10 00:00"),
    ("o2", "c2", "delivered", "2017-02-01 00:00", "2017-02-10 12:00", "2017-02-10 00:00"),
    ("o3", "c3", "delivered", "2018-02-02 00:00", "2018-02-12 00:00", "2018-02-12 00:00"),
    ("o4", "c4", "delivered", "2018-02-01 12:00", None, "2018-02-20 00:00"),
    ("o5", "c5", "delivered", "2018-03-10 09:00", "2018-03-19 00:00", "2018-03-20 00:00"),
    ("o6", "c6", "delivered", "2018-03-10 09:00", "2018-03-19 00:00", "2018-03-20 00:00"),
    ("o7", "c7", "delivered", "2018-08-01 00:00", "2018-08-17 00:00", "2018-08-20 00:00"),
    ("o8", "c8", "canceled", "2018-09-01 00:00", None, "2018-09-20 00:00"),
]

BUYERS = [
    ("c1", "A"),
    ("c2", "A"),
    ("c3", "B"),
    ("c4", "C"),
    ("c5", "D"),
    ("c6", "D"),
    ("c7", "E"),
    ("c8", "F"),
]

# order, item, price, freight
LINES = [
    ("o1", 1, 40, 10),
    ("o1", 2, 20, 5),
    ("o2", 1, 20, 5),
    ("o3", 1, 140, 10),
    ("o5", 1, 290, 10),
    ("o6", 1, None, 10),
    ("o6", 2, 5, 1),
    ("o7", 1, 45, 4.99),
    ("o8", 1, 1, 1),
]

# order, sequence, type (listed out of sequence order on purpose)
PAYMENTS = [
    ("o1", 2, "credit_card"),
    ("o1", 1, "voucher"),
    ("o2", 1, "boleto"),
    ("o3", 1, "credit_card"),
    ("o5", 1, "credit_card"),
    ("o6", 1, "credit_card"),
    ("o7", 1, "boleto"),
    ("o8", 1, "voucher"),
]

# review, order, score, created, answered
REVIEWS = [
    ("r1b", "o1", 5, "2017-02-12 00:00", "2017-02-13 00:00"),
    ("r1a", "o1", 2, "2017-02-09 00:00", "2017-02-10 00:00"),
    ("r2", "o2", 3, "2017-02-11 00:00", "2017-02-12 00:00"),
    # Same creation day: the answered review comes first, the unanswered last.
    ("r3a", "o3", 1, "2018-02-13 00:00", None),
    ("r3b", "o3", 5, "2018-02-13 00:00", "2018-02-14 00:00"),
    ("r7", "o7", 4, "2018-08-18 00:00", "2018-08-19 00:00"),
    ("r8", "o8", 1, "2018-09-21 00:00", "2018-09-22 00:00"),
]


def fixture_tables(spark) -> dict:
    """The fixture as DataFrames with the declared raw schemas."""

    def frame(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    orders = frame(
        "shop_orders",
        [
            (o, c, s, ts(p), None, None, ts(dv) if dv else None, ts(e))
            for o, c, s, p, dv, e in ORDERS
        ],
    )
    buyers = frame("buyers", [(c, u, 1000, "city", "SP") for c, u in BUYERS])
    lines = frame(
        "order_lines",
        [(o, i, "p1", "s1", ts("2018-01-01 00:00"), d(p), d(f)) for o, i, p, f in LINES],
    )
    payments = frame("order_payments", [(o, s, t, 1, d(10)) for o, s, t in PAYMENTS])
    reviews = frame(
        "order_reviews",
        [(r, o, sc, None, None, ts(c), ts(a) if a else None) for r, o, sc, c, a in REVIEWS],
    )
    return {
        "shop_orders": orders,
        "buyers": buyers,
        "order_lines": lines,
        "order_payments": payments,
        "order_reviews": reviews,
    }
