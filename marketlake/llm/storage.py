"""Intermediate tables in the cluster's shared folder.

Operators that use a result several times write it once as Parquet below
``spark.checkpoint.dir``. The files survive the loss of executors and end the
lineage, so nothing before them is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
