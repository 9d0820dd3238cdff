"""An idempotent sink for streaming aggregates kept in update mode.

Each micro-batch's updated rows are written to ``<path>/batch_id=<N>``,
replacing that folder. A batch that is replayed after a failure (same
batch id, same input files) therefore overwrites its own earlier attempt
instead of adding to it, which makes the sink exactly-once. The current
state is the row from the highest batch id per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


class BatchLogSink:
    """``foreachBatch`` target writing each batch's updated rows under its id."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest written row per key (NULL keys included) from a ``BatchLogSink`` folder."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def drain(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which timers and large states need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
