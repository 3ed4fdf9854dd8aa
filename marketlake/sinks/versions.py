"""Catalog tables published as whole versions, of which the last few stay readable.

A version is written to a slot that no reader of the current one uses. Only when
all its tables are complete does the catalog point to them, one change of
location per table, so a reader finds a full table at any moment. There are as
many slots as versions are kept: a new version takes the place of the oldest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import flat_schema
from marketlake.sinks.files import read_stored

SLOTS = flat_schema("number bigint, version string, is_complete boolean, slot int")


# Columns by which tables are looked up beside their sort key.
LOOK_UPS = {"fact_transactions": ("account_id", "customer_id"), "fact_payments": ("account_id",), "fact_fees": ("transaction_id",)}


def write_sorted(df: DataFrame, sort_key: tuple[str, ...] | list[str], path: str,
                 partitions: int | None = None, look_ups: tuple[str, ...] = ()) -> None:
    """Store ``df`` clustered on its sort key: range-partitioned so files
    hold disjoint key ranges, and sorted inside each file, so readers skip
    files and row groups by key. Without ``partitions`` adaptive execution
    sizes the files. Columns in ``look_ups`` get a Bloom filter per row group,
    so a search for one of their values skips most groups too."""
    writer = df.repartitionByRange(*([partitions] if partitions else []), *sort_key).sortWithinPartitions(*sort_key).write
    for column in look_ups:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True).option(
            f"parquet.bloom.filter.adaptive.enabled#{column}", True)
    writer.mode("overwrite").parquet(path)


def kept_versions(spark: SparkSession, root: str) -> DataFrame:
    """The versions under ``root`` that can be read: ``number, version, slot``, the current one with the highest number."""
    return read_stored(spark, f"{root}/slots", SLOTS).where("is_complete").select("number", "version", "slot")


def _mark(spark: SparkSession, root: str, slot: int, number: int, version: str, is_complete: bool) -> None:
    spark.createDataFrame([(number, version, is_complete)], "number bigint, version string, is_complete boolean").coalesce(
        1).write.mode("overwrite").parquet(f"{root}/slots/slot={slot}")


def _point_to(spark: SparkSession, name: str, df: DataFrame, path: str) -> None:
    """Let the catalog table read ``path``; only a change of columns makes it a new table."""
    if spark.catalog.tableExists(name):
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{c}` {t}" for c, t in df.dtypes)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def publish(spark: SparkSession, tables: dict[str, tuple[DataFrame, tuple[str, ...]]], database: str, root: str,
            version: str = "", keep: int = 3) -> str:
    """Store ``tables`` (name to rows and sort key) as the current version; returns its folder.

    ``root`` belongs to this set of tables alone, and one job at a time may
    publish there. Until the new version is complete, readers keep the one
    before; ``keep`` (2 at least) counts both.
    """
    if keep < 2:
        raise ValueError("keep at least 2 versions: readers use one while the next is written")
    slots = {r["slot"]: r for r in read_stored(spark, f"{root}/slots", SLOTS).collect()}
    number = max((r["number"] for r in slots.values()), default=0) + 1
    free = [s for s in range(keep) if s not in slots]
    slot = free[0] if free else min(slots.values(), key=lambda r: (r["is_complete"], r["number"]))["slot"]
    folder = f"{root}/slot-{slot}"
    _mark(spark, root, slot, number, version, is_complete=False)
    with ThreadPoolExecutor(4) as pool:  # many tables are small: their jobs run side by side
        list(pool.map(lambda item: write_sorted(*item[1], f"{folder}/{item[0]}", look_ups=LOOK_UPS.get(item[0], ())),
                      tables.items()))
    _mark(spark, root, slot, number, version, is_complete=True)
    # the database folder sits beside the tables, in the same shared storage
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}.db'")
    for name, (df, _) in tables.items():
        _point_to(spark, f"`{database}`.`{name}`", df, f"{folder}/{name}")
    return folder
