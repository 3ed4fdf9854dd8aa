"""Numbering the rows of groups of any size.

A window sends a whole group to one task. Here rows are cut into sorted ranges
instead, so a large group spreads over as many tasks as its rows need, and each
range learns how many rows of its first group came before it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sinks.files import staged


def number_rows(rows: DataFrame, group: list[str], order: list[str], name: str, folder: str,
                of_group: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``name``, counting from 1 within ``group`` by ``order``.

    ``of_group`` may hold further columns, with at most one row per group; they
    are added here because a join by group alone would bring a large group back
    together. Rows equal in ``order`` are numbered in any order. The sorted rows
    are stored in ``folder``, a new one, so that a repeated task finds them alike.
    """
    # Ids rise with the range and, inside it, with the row; their upper bits are the range.
    ranges = staged(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .withColumn("_id", F.monotonically_increasing_id()), folder)
    ranges = ranges.withColumn("_range", F.shiftright("_id", 33))
    parts = ranges.groupBy(*group, "_range").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy(*group).orderBy("_range")) - F.col("_n")
    parts = parts.withColumn("_before", earlier).drop("_n")
    added = []
    if of_group is not None:
        added = [c for c in of_group.columns if c not in group]
        parts = _joined(parts, of_group, group, "left")
    return _joined(ranges, parts, [*group, "_range"], "inner").select(
        *rows.columns, (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias(name), *added)


def _joined(left: DataFrame, right: DataFrame, by: list[str], how: str) -> DataFrame:
    """Equality join in which null keys meet each other."""
    right = right.withColumnsRenamed({c: f"_of_{c}" for c in by})
    return left.join(right, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by)), how).drop(*[f"_of_{c}" for c in by])
