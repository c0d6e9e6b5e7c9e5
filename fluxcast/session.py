"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "fluxcast",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC wall clock, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; it is used as is. Only when the setting is unset
    (a local test session) is a fresh folder made, under ``fallback`` or the system temp folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    base = fallback or tempfile.mkdtemp(prefix="fluxcast-ckpt-")
    os.makedirs(base, exist_ok=True)
    spark.conf.set(CHECKPOINT_CONF, base)
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared checkpoint folder for a job's written tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/fluxcast-out/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used for tables that many later jobs read (training rows, fold tables): they are neither
    recomputed nor lost with an executor, because the checkpoint lives on shared storage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
