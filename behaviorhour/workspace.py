"""Shared working folders for staged data, sink tables and stream checkpoints.

Intermediate results and fresh output locations live under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster must be
shared storage that every executor can reach. Only a local session without
one gets a private temporary folder, so that tests and local runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder reachable by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="behaviorhour-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(label: str) -> str:
    """A new catalog table name, unique within the session."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so later steps never recompute it."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _located(spark: SparkSession, path: str):
    """A path and the file system it lies on, which may be any that Spark can write to."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file on shared storage without running a job."""
    files, place = _located(spark, path)
    files.create(place, True).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files in a folder on shared storage."""
    files, place = _located(spark, folder)
    return [found.getPath().getName() for found in files.listStatus(place)]
