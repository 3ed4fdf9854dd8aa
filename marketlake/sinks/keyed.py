"""A stored table with one current row per key, kept by merging batches.

Rows are partitioned by a day column that is part of the key (so a key
never moves between partitions). A merge reads only the partitions its
batch touches, keeps the greatest row per key by the ordering columns
(stored and incoming alike), checkpoints the result and rewrites those
partitions. Merging the same batch again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.latest import latest_rows
from marketlake.sinks.files import distinct_values, overwrite_partitions, stored_partitions


def merge_latest(batch: DataFrame, path: str, keys: list[str], order: list[str | Column],
                 partition: str) -> list:
    """Upsert ``batch`` into the keyed table at ``path``; returns the
    partition values rewritten."""
    spark = batch.sparkSession
    values = distinct_values(batch, partition)
    if not values:
        return []
    stored = stored_partitions(spark, path, batch.schema, partition, values).select(*batch.columns)
    previous = distinct_values(stored, partition)
    merged = latest_rows(stored.unionByName(batch), keys, order).select(*batch.columns)
    overwrite_partitions(merged.checkpoint(eager=True), path, partition, previous=previous)
    return values

