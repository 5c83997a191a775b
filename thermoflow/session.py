"""Session helpers shared by the jobs.

Jobs never read the wall clock or a machine-local folder: times come in as
arguments and durable state (checkpoints, staging tables) lives under the folder
named by ``spark.checkpoint.dir``, which on a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time (topic and bucket times are UTC
# instants), adaptive execution for skew and partition coalescing, and Parquet
# timestamps written as INT64 micros so min/max statistics allow pruning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "thermoflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on for an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job state, from ``spark.checkpoint.dir``.

    Raises when the session does not name one: jobs must not fall back to a
    folder that only one machine can see.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise ValueError(f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's staging data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
