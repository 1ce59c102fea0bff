"""Session settings and shared locations used by every shop job."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on for their semantics, not only for speed.
#  * JSON documents that repeat a key keep the last value, as the shop's
#    JSON columns always did.
#  * Timestamps are interpreted and truncated in UTC.
SEMANTIC_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only steer the physical plan.
PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every shop job needs; safe to call repeatedly."""
    for key, value in {**PLAN_SETTINGS, **SEMANTIC_SETTINGS}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and their outputs below it, so it must be
    visible to every executor (HDFS, S3, a shared mount). It is read from the
    session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder below which all runs of ``job`` write."""
    return f"{shared_dir(spark)}/shopframe/{job}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never used output folder for one run of ``job``."""
    return f"{job_dir(spark, job)}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which every run of ``job`` over one data folder finds the state of earlier runs."""
    return f"{job_dir(spark, job)}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:32]}"
