"""Spark session settings and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (timestamps are zone-less),
# adaptive execution for runtime re-planning, skew splitting and partition
# coalescing, and ANSI arithmetic.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "churnscope",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators expect.

    On a cluster leave ``master`` unset so the launcher decides; set
    ``shuffle_partitions`` to roughly total shuffle bytes / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, making sure Spark uses it.

    The folder is taken from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory). Only a local-mode session without one
    gets a fresh temporary folder; a cluster session must name shared
    storage, because a machine-local folder is lost with its executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so checkpoints survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="churnscope-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_base_dir(spark: SparkSession) -> str:
    """The shared storage folder the session names for checkpoints.

    This is the configured ``spark.checkpoint.dir`` itself, not the per-run
    subfolder Spark creates inside it, so written tables keep their place
    from one run to the next.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return (configured or checkpoint_dir(spark)).rstrip("/")


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint storage for written tables.

    ``parts`` name the folder, so calling again with the same parts gives
    the same folder (a rerun replaces what it wrote before).
    """
    checkpoint_dir(spark)
    return "/".join([shared_base_dir(spark), "churnscope-work", *parts])


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint storage."""
    return shared_work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
