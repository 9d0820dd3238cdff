"""Churn alerts from the order stream: who fell silent, and who came back.

The stream's clock is the latest purchase seen. A timer goes off when the clock
passes somebody's last purchase by the churn period, so an alert needs no
further order of theirs. Orders may arrive however late: they are merged into
the person's history, and alerts that no longer hold go.

Of a history only its active spells are kept, runs of purchases without a
churn-long gap. Their number is bounded by the time covered, not by the orders,
so a person with very many orders needs no more state than others. Persons are
kept in groups with one timer each, since reading and writing the state of every
single person would take most of the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from churnscope.functions.exprs import micros_between, ntz_literal
from churnscope.operators.customers import CHURN_DAYS, PERSON
from churnscope.operators.fact import DELIVERED
from churnscope.streaming.sinks import BatchLogSink, latest_rows, rocksdb_state

MICROS_PER_DAY = 86_400_000_000
EPOCH = "1970-01-01"
# Groups of persons whose state is read and written together. Each takes some
# 60 bytes a person in memory.
GROUPS = 1024


def merged_spells(rows: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Join the spells of each person that have no more than ``gap`` between them.

    ``rows`` has a ``first`` and ``last`` purchase of a person per row, in any
    order and overlapping or not. Those that were ``kept`` before stay so only
    if nothing changed them.
    """
    person = pd.factorize(rows[PERSON], use_na_sentinel=False)[0]
    order = np.lexsort((rows["first"], person))
    rows, person = rows.iloc[order], person[order]
    first, last = rows["first"].to_numpy(), rows["last"].groupby(person).cummax().to_numpy()
    starts = np.ones(len(rows), bool)
    starts[1:] = (person[1:] != person[:-1]) | (first[1:] - last[:-1] > gap)
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], len(rows))[: len(begin)] - 1
    spell = np.cumsum(starts) - 1
    same = rows["kept"].to_numpy() & (first == first[begin][spell]) & (rows["last"].to_numpy() == last[end][spell])
    kept = np.bincount(spell[same], minlength=len(begin)) > 0
    return pd.DataFrame({PERSON: rows[PERSON].to_numpy()[begin], "first": first[begin], "last": last[end], "kept": kept})


def spells_of(people, firsts, lasts, kept: bool) -> pd.DataFrame:
    return pd.DataFrame({PERSON: people, "first": firsts, "last": lasts, "kept": kept}).astype({"first": "int64", "last": "int64", "kept": bool})


def active_spells(purchases: np.ndarray, spells: list[tuple[int, int]], gap: int) -> list[tuple[int, int]]:
    """First and last purchase of one person's spells after more ``purchases`` became known."""
    firsts, lasts = ([*(spell[i] for spell in spells), *purchases] for i in (0, 1))
    merged = merged_spells(spells_of(None, firsts, lasts, False), gap)
    return list(zip(merged["first"].tolist(), merged["last"].tolist(), strict=True))


def silences(spells: pd.DataFrame, clock: int, gap: int) -> pd.DataFrame:
    """A row per person of some sorted ``spells`` with when each churn-long silence began and ended."""
    person = pd.factorize(spells[PERSON], use_na_sentinel=False)[0]
    final = np.diff(person, append=-1) != 0
    last = spells["last"].to_numpy()
    back = np.append(spells["first"].to_numpy()[1:], 0).astype(object)
    back[final] = None
    silent = ~final | (clock - last > gap)
    # Where the silences of each person end in the list of all.
    ends = np.cumsum(silent)[final].tolist()
    lasts, returns = last[silent].tolist(), back[silent].tolist()
    ranges = list(zip([0, *ends], ends, strict=False))
    columns = {"last_orders": [lasts[a:b] for a, b in ranges], "returns": [returns[a:b] for a, b in ranges]}
    return pd.DataFrame({PERSON: spells[PERSON].to_numpy()[final], **columns})


class Silences(StatefulProcessor):
    """Keeps the spells of a group of persons and reports all silences of those for whom they change.

    Times are microseconds, the clock's too. ``told`` is the clock up to which
    silences were reported, and ``due`` when the next one becomes churn.
    """

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("spells", "told bigint, due bigint, spells binary")

    def advance(self, found: pd.DataFrame | None, clock: int, fired: bool) -> Iterator[pd.DataFrame]:
        """Add the spells ``found``, report what changed or became churn, and set the next timer."""
        told, due, spells = 0, None, spells_of([], [], [], True)
        if self.state.exists():
            told, due, data = self.state.get()
            table = pa.ipc.open_stream(bytes(data)).read_all()
            spells = spells_of(*(table.column(i).to_pandas() for i in range(3)), True)
        if found is not None:
            spells = merged_spells(pd.concat([spells, found]) if len(spells) else found, self.gap)
        person = pd.factorize(spells[PERSON], use_na_sentinel=False)[0]
        final = np.diff(person, append=-1) != 0
        churned = spells["last"].to_numpy() + self.gap + 1
        news = ~spells["kept"].to_numpy() | final & (churned > told) & (churned <= clock)
        told_of = np.bincount(person[news], minlength=person[-1] + 1)[person] > 0
        coming = churned[final & (churned > clock)]
        following = int(coming.min()) if len(coming) else None
        if following != due or fired:
            if due is not None and not fired:
                self.handle.deleteTimer(due)
            if following is not None:
                self.handle.registerTimer(following)
        table = pa.table([pa.array(spells[PERSON], pa.string()), pa.array(spells["first"]), pa.array(spells["last"])], ["person", "first", "last"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        self.state.update((clock, following, sink.getvalue().to_pybytes()))
        if told_of.any():
            yield silences(spells[told_of], clock, self.gap)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found = None
        for part in rows:
            new = spells_of(part[PERSON], part["purchase"], part["purchase"], False)
            found = merged_spells(new if found is None else pd.concat([found, new]), self.gap)
        yield from self.advance(found, timerValues.getCurrentWatermarkInMs(), False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.advance(None, timerValues.getCurrentWatermarkInMs(), True)

    def close(self) -> None:
        pass


def churn_alert_stream(orders: DataFrame, buyers: DataFrame, days: int = CHURN_DAYS, groups: int = GROUPS) -> DataFrame:
    """For each person whose silences changed: when they began (``last_orders``) and ended (``returns``).

    Only delivered orders count; those without a buyers row belong to the
    person without an id. ``groups`` must stay the same when a stream goes on
    from its checkpoint.
    """
    purchase = micros_between(ntz_literal(EPOCH), "order_purchase_timestamp")
    people = buyers.select("customer_id", PERSON)
    purchases = orders.where(F.col("order_status") == F.lit(DELIVERED)).select("customer_id", purchase.alias("purchase"))
    # Timers count milliseconds. The clock shows microseconds as such, so that
    # a silence is churn to the microsecond. It is not handed on to the timers'
    # operator, which would otherwise drop every order behind the clock.
    clocked = purchases.withColumn("clock", F.timestamp_millis("purchase")).withWatermark("clock", "0 seconds")
    return (
        clocked.select("customer_id", "purchase")
        .join(people, "customer_id", "left")
        .select(F.pmod(F.xxhash64(PERSON), F.lit(groups)).alias("group"), PERSON, "purchase")
        .groupBy("group")
        .transformWithStateInPandas(
            Silences(days * MICROS_PER_DAY),
            f"{PERSON} string, last_orders array<bigint>, returns array<bigint>",
            "Update",
            "EventTime",
        )
    )


def start_churn_alerts(alerts: DataFrame, state_dir: str, checkpoint_location: str) -> StreamingQuery:
    """Write a ``churn_alert_stream`` to an idempotent log, until drained."""
    writer = alerts.writeStream.outputMode("update").foreachBatch(BatchLogSink(state_dir))
    with rocksdb_state(alerts.sparkSession):
        return writer.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()


def churn_alerts_state(spark: SparkSession, state_dir: str, days: int = CHURN_DAYS) -> DataFrame:
    """All alerts that hold now: ``last_order``, ``churned_at`` and ``returned_at`` (NULL while silent)."""

    def moment(micros: F.Column) -> F.Column:
        return ntz_literal(EPOCH) + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))

    silences = F.explode(F.arrays_zip("last_orders", "returns")).alias("silence")
    current = latest_rows(spark, state_dir, [PERSON]).select(PERSON, silences)
    last = F.col("silence.last_orders")
    return current.select(
        PERSON,
        moment(last).alias("last_order"),
        moment(last + F.lit(days * MICROS_PER_DAY)).alias("churned_at"),
        moment(F.col("silence.returns")).alias("returned_at"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what the drained stream holds.

STREAM_CHURN_ALERTS_SQL = """
WITH purchases AS (
    SELECT DISTINCT b.customer_unique_id, o.order_purchase_timestamp AS last_order
    FROM shop_orders o LEFT JOIN buyers b ON b.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
), followed AS (
    SELECT *, lead(last_order) OVER (PARTITION BY customer_unique_id ORDER BY last_order) AS returned_at,
           max(last_order) OVER () AS as_of
    FROM purchases
)
SELECT customer_unique_id, last_order, last_order + INTERVAL 180 DAY AS churned_at, returned_at
FROM followed
WHERE coalesce(returned_at, as_of) > last_order + INTERVAL 180 DAY
"""
