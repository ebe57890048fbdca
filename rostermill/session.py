"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster the checkpoint folder comes from ``spark.checkpoint.dir``; ``checkpoint_dir`` is
    only applied when that setting is absent (tests and local runs).
    """
    builder = SparkSession.builder.master(master).appName("rostermill")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only where none is configured.

    A local-path fallback is only taken by a ``local[...]`` session: on a cluster, checkpoints must
    live in the shared folder named by ``spark.checkpoint.dir`` so they outlive lost executors.
    """
    existing = checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if "://" not in fallback and not spark.sparkContext.master.startswith("local"):
        return require_checkpoint_dir(spark)
    os.makedirs(fallback, exist_ok=True) if "://" not in fallback else None
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, or an error telling the caller to configure one."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value
