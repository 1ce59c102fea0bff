"""Writing job outputs: versions, all-or-nothing publication and read-back.

A job that produces several tables writes each one below the folder of a new version in the
cluster-shared location and writes a manifest last. ``newest_version`` only finds versions whose
manifest is complete, so the outputs of a run become visible together or not at all, and a failed or
repeated run never mixes with another. Versions are kept apart by a key, such as ``inputs_key``, so
that a result is never taken for that of other inputs.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.session import fresh_dir, job_dir

MANIFEST = "_manifest"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def inputs_key(*tables: DataFrame, parameters: str = "") -> str:
    """A name for these parameters and the exact files that the tables, read from files, consist of."""
    files = reduce(DataFrame.union, [
        t.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for t in tables])
    digest = files.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
    return hashlib.sha256(f"{parameters}\n{tuple(digest)}".encode()).hexdigest()[:32]


def folder_key(data_dir: str) -> str:
    """A name for the data folder, for outputs that a later run over the same folder replaces."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]


def newest_version(spark: SparkSession, job: str, key: str) -> str | None:
    """The folder of the latest complete version that ``publish`` wrote for the job and key."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{job_dir(spark, job)}/{key}/*/{MANIFEST}/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return max((f.getPath().getParent().getParent().toString() for f in found), default=None)


def publish(spark: SparkSession, job: str, outputs: dict[str, DataFrame], key: str = "any",
            partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write every output as a new version for ``key``, then its manifest; returns the table paths.

    ``partition_by`` names the columns that an output's folders are split by.
    """
    base = f"{job_dir(spark, job)}/{key}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    paths = {name: write_parquet(df, f"{base}/{name}", (partition_by or {}).get(name)) for name, df in outputs.items()}
    manifest = spark.createDataFrame(sorted(paths.items()), "table string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/{MANIFEST}")
    return paths


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stage(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` once as Parquet in the shared folder and continue from the written copy.

    This cuts lineage like a reliable checkpoint but computes the data once
    (an eager checkpoint runs its plan a second time to write it) and keeps
    columnar statistics for the steps that read it back.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_parquet(df, fresh_dir(spark, f"stage/{name}"), partition_by))
