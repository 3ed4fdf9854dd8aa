"""Session settings and the storage root used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts at run time, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder for tables and stream state written by the jobs.

    An explicit ``root`` wins; otherwise the cluster's shared
    ``spark.checkpoint.dir`` is used. There is deliberately no fallback to a
    machine-local folder: on a cluster every executor must see the same path.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "no storage root: pass one explicitly or set spark.checkpoint.dir to a shared folder")
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark, root)}/marketlake/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
