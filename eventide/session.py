"""Session settings the jobs rely on, and where they keep their state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Event times are epoch based; every job reads and prints them in UTC.
# Joins broadcast a side only once its size has been measured at run time:
# the planner's static estimate is switched off, adaptive execution decides.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}

# Settings every analysis relies on, applied to whatever session runs it.
REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def build_session(master: str | None = None, app: str = "eventide", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session to UTC (windows and days are UTC based) and to measured broadcasts."""
    for key, value in REQUIRED.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Live jobs keep their checkpoints, intermediate tables and outputs below it,
    so that a restarted job on any executor finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; live jobs need a shared folder for their state"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the state root for one run of a job."""
    return f"{state_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:12]}"
