"""Keeping a stored order fact current by merging batches of orders.

The store is a change log: every merge writes one numbered folder of
changes, where each order of the batch is either a full fact row (it is
delivered) or a removal marker (it is not, or no longer, delivered). The
current table is the latest change per ``order_id`` that is not a removal.

Merging writes only the batch's changes, never rewrites the table, and a
batch merged twice yields the same changes again, so replaying a batch
leaves the current table unchanged. Resolving the latest change is a
``groupBy(order_id)`` with ``max_by``, combined map-side. ``compact``
folds the log into a snapshot so later reads start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.filters import may_be_among
from churnscope.operators.fact import DELIVERED, ORDER_FACT_COLUMNS, delivered_orders, order_fact

SEQ = "change_seq"
REMOVED = "removed"


def _changes_dir(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/changes"


def _snapshots_dir(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/snapshots"


def _numbered_folders(spark: SparkSession, parent: str) -> list[int]:
    """Sequence numbers of the complete ``change_seq=N`` folders under ``parent``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    seqs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{SEQ}="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                seqs.append(int(name.split("=", 1)[1]))
    return sorted(seqs)


def _claimed_number(spark: SparkSession, parent: str) -> int:
    """The next sequence number, claimed by a file that only one merge can create."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    done = _numbered_folders(spark, parent)
    seq = (done[-1] + 1) if done else 1
    while not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(path, f"_claimed-{seq}")):
        seq += 1
    return seq


def batch_changes(
    batch_orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """The changes one batch makes: fact rows for its delivered orders and
    removal markers for its other orders. A fact row reflects all lines,
    payments and reviews known at merge time; nearly all those of orders
    outside the batch are left out before anything is shuffled."""
    kept = delivered_orders(batch_orders, status)
    ordered, bought = may_be_among(kept.select("order_id")), may_be_among(kept.select("customer_id"))
    lines, payments, reviews = (t.where(ordered("order_id")) for t in (lines, payments, reviews))
    buyers = buyers.where(bought("customer_id"))
    rows = order_fact(batch_orders, buyers, lines, payments, reviews, status).withColumn(
        REMOVED, F.lit(False)
    )
    gone = (
        batch_orders.where(~(F.col("order_status") == F.lit(status)) | F.col("order_status").isNull())
        .select("order_id")
        .join(kept.select("order_id"), "order_id", "left_anti")
    )
    markers = gone.select(
        "order_id",
        *[
            F.lit(None).cast(rows.schema[c].dataType).alias(c)
            for c in ORDER_FACT_COLUMNS
            if c != "order_id"
        ],
        F.lit(True).alias(REMOVED),
    )
    return rows.unionByName(markers)


def merge_batch(
    spark: SparkSession,
    store_dir: str,
    batch_orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> int:
    """Merge one batch of ``shop_orders`` rows into the store; returns its sequence number."""
    seq = _claimed_number(spark, _changes_dir(store_dir))
    changes = batch_changes(batch_orders, buyers, lines, payments, reviews)
    changes.write.parquet(f"{_changes_dir(store_dir)}/{SEQ}={seq}")
    return seq


def change_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest snapshot (as one change set) and the changes merged after it."""
    changes = _numbered_folders(spark, _changes_dir(store_dir))
    snaps = _numbered_folders(spark, _snapshots_dir(store_dir))
    if not changes:
        raise FileNotFoundError(f"no merged batches under {store_dir}")
    parts = []
    since = 0
    if snaps:
        since = snaps[-1]
        parts.append(
            spark.read.option("basePath", _snapshots_dir(store_dir)).parquet(
                f"{_snapshots_dir(store_dir)}/{SEQ}={since}"
            )
        )
    newer = [f"{_changes_dir(store_dir)}/{SEQ}={s}" for s in changes if s > since]
    if newer:
        parts.append(spark.read.option("basePath", _changes_dir(store_dir)).parquet(*newer))
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    return log


def latest_changes(log: DataFrame, key: str) -> DataFrame:
    """The latest change of each ``key`` in a change log, removals dropped."""
    columns = [c for c in log.columns if c not in (key, SEQ)]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(SEQ)).alias("_latest"))
    return latest.where(~F.col(f"_latest.{REMOVED}")).select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns if c != REMOVED])


def current_fact(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored fact as of the last merge: the latest change per order, removals dropped."""
    return latest_changes(change_log(spark, store_dir), "order_id").select(*ORDER_FACT_COLUMNS)


def compact(spark: SparkSession, store_dir: str) -> int:
    """Fold the log into a snapshot numbered like the last merge; later reads
    start from it and skip the changes it covers."""
    last = _numbered_folders(spark, _changes_dir(store_dir))[-1]
    snapshot = current_fact(spark, store_dir).withColumn(REMOVED, F.lit(False))
    snapshot.write.mode("overwrite").parquet(f"{_snapshots_dir(store_dir)}/{SEQ}={last}")
    return last
