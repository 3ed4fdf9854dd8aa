"""Parquet tables rewritten one partition at a time.

Stored tables are partitioned by a day column. A job that changes some days
reads those partitions, merges, checkpoints the merge (it must not read the
files it is about to replace) and overwrites exactly those partitions; all
other partitions are left untouched. Rerunning the same change yields the
same files, so retried or replayed batches are harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Above this many touched partition values, stored rows are selected by a
# join instead of a literal IN-list.
IN_LIST_LIMIT = 10_000


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` if absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new folder and return the written table, for
    results that several steps read."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_partitions(spark: SparkSession, path: str, schema: StructType, column: str,
                      values: list) -> DataFrame:
    """Stored rows whose partition ``column`` is one of ``values``; the
    filter prunes partitions (and row groups, by statistics, for
    non-partition columns)."""
    stored = read_stored(spark, path, schema)
    if len(values) <= IN_LIST_LIMIT:
        non_null = [v for v in values if v is not None]
        cond = F.col(column).isin(non_null) if non_null else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col(column).isNull()
        return stored.where(cond)
    keys = spark.createDataFrame([(v,) for v in values], StructType([schema[column]]))
    return stored.join(keys, stored[column].eqNullSafe(keys[column]), "left_semi")


def overwrite_partitions(df: DataFrame, path: str, by: list[str] | str,
                         previous: list | set | None = None) -> None:
    """Replace exactly the partitions present in ``df``. ``previous`` lists
    the partition values (single partition column) that held rows before
    this write; those ``df`` no longer holds are rewritten empty, so a
    partition whose rows all went away is cleared. ``df`` must not read
    ``path`` (checkpoint it first), and ``previous`` must be computed
    before the call."""
    cols = [by] if isinstance(by, str) else by
    if not previous and df.isEmpty():
        return
    # rebalance clusters rows by partition so each partition gets few files;
    # adaptive execution splits an oversized partition and merges tiny ones
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
    if previous:
        present = set(distinct_values(df, cols[0]))
        empty = StructType([f for f in df.schema.fields if f.name != cols[0]])
        for value in set(previous) - present:
            folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            df.sparkSession.createDataFrame([], empty).write.mode("overwrite").parquet(
                f"{path}/{cols[0]}={folder}")


def write_partitioned(df: DataFrame, path: str, by: list[str] | str, mode: str = "overwrite") -> None:
    """Lay rows out by ``by``. In overwrite mode only the partitions
    present in ``df`` are replaced, so reruns of a day are repeatable."""
    cols = [by] if isinstance(by, str) else by
    writer = df.hint("rebalance", *cols).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*cols).parquet(path)


def distinct_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (days of a batch)."""
    return [r[0] for r in df.select(column).distinct().collect()]
