"""Session helpers: building a session and locating the shared working folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "panelcast",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written intermediate tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelcast/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of a job on ``source`` continues, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/panelcast/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
