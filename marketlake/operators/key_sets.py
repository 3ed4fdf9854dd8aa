"""Sets of whole-number keys stored as bitmaps, for asking which values exist.

A row of a key set is one 64-bit word that stands for 64 consecutive keys of one
set. Dense ids take well under a byte each, so sets of hundreds of millions of
keys can travel to every task and the values asked about need no shuffle.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A word with its set and position takes about 60 bytes in a broadcast table.
BROADCAST_WORDS = 2_000_000


def key_bits(df: DataFrame, column: str) -> Column:
    """A whole number as a long. Unsigned 64-bit ids keep their 64 bits, so different ids stay different."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, DecimalType):
        value = F.when(value >= Decimal(2 ** 63), value - F.lit(Decimal(2 ** 64))).otherwise(value)
    return value.cast("bigint")


def key_sets(sets: list[tuple[DataFrame, str]]) -> DataFrame:
    """``key_set, word_no, word`` for the values of a column each; sets are numbered in order, nulls left out."""
    keys = reduce(DataFrame.unionByName, (
        df.select(F.lit(i).alias("key_set"), key_bits(df, column).alias("key")) for i, (df, column) in enumerate(sets)))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("key").bitwiseAND(63).cast("int"))
    return (keys.where(F.col("key").isNotNull()).groupBy("key_set", F.shiftright("key", 6).alias("word_no"))
            .agg(F.bit_or(bit).alias("word")))


def count_missing(asked: DataFrame, stored_sets: DataFrame, by: str, most_words: int = BROADCAST_WORDS) -> DataFrame:
    """Per ``by``: ``n_values`` asked about and ``n_missing`` of them that are not in their set.

    ``asked`` has ``by``, ``key_set`` and ``key``, nulls not counted;
    ``stored_sets`` is a written result of ``key_sets``. Up to ``most_words``
    words are sent to all tasks. Larger sets are joined by shuffle, and then
    equal values are counted first, so that a frequent one is a single row.
    """
    asked = asked.where(F.col("key").isNotNull())
    if stored_sets.count() <= most_words:
        asked, stored_sets = asked.withColumn("n", F.lit(1).cast("bigint")), F.broadcast(stored_sets)
    else:
        asked = asked.groupBy(by, "key_set", "key").agg(F.count(F.lit(1)).alias("n"))
    found = asked.withColumn("word_no", F.shiftright("key", 6)).join(stored_sets, ["key_set", "word_no"], "left")
    held = F.call_function("getbit", F.coalesce("word", F.lit(0).cast("bigint")), F.col("key").bitwiseAND(63).cast("int"))
    return found.groupBy(by).agg(F.sum("n").alias("n_values"), F.sum(F.when(held == 0, F.col("n")).otherwise(0)).alias("n_missing"))
