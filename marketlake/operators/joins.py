"""Joining a large fact to a dimension when a few keys carry much of the fact.

A sort-merge join sends every row of a key to one task, so a key holding a
third of the fact becomes a third of the job in one task. Hot keys are
found by counting the fact per key (map-side combined, one row per key);
their fact rows get a salt spread over ``buckets`` values and their
dimension rows are repeated once per salt value, so the hot key is joined
by ``buckets`` tasks. Only hot keys are repeated, and how many keys can be
hot is bounded by construction: at most ``rows / threshold`` of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(fact: DataFrame, key: str, share: float = 0.01, min_rows: int = 100_000) -> list:
    """Keys holding more than ``share`` of the fact's rows (and at least
    ``min_rows``); at most ``1 / share`` keys can qualify."""
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = max(min_rows, int(total * share))
    return [r[0] for r in counts.where(F.col("_n") > threshold).select(key).collect()]


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                buckets: int = 32, hot: list | None = None, salt_by: str | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys split over ``buckets``
    tasks. ``salt_by`` (a column of the fact, default a hash of the whole
    row) spreads a hot key's rows deterministically, so a retried task
    routes every row to the same bucket again."""
    hot = hot_keys(fact, key) if hot is None else hot
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    spread = F.xxhash64(F.col(salt_by)) if salt_by else F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn("_salt", F.when(is_hot, F.pmod(spread, F.lit(buckets))).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    salted_dim = dim.withColumn("_salt", F.explode(copies))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def as_of_join(facts: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str = "valid_from",
               valid_to: str = "valid_to", days: int = 7, hot: list | None = None) -> DataFrame:
    """``facts`` with the columns of the version of ``key`` that held at time ``at``, null if none did.

    A version holds from ``valid_from`` until before ``valid_to`` (null: still).
    Versions of one key must not overlap, so every fact stays one row. Facts of
    hot keys are cut into spells of ``days`` days and meet only the versions of
    their spell, so one busy key spreads over as many tasks as it has spells.
    """
    hot = hot_keys(facts, key) if hot is None else hot
    spell = lambda time: F.floor(F.unix_seconds(time) / (86_400 * days))
    held = versions.withColumnRenamed(key, "_key")
    facts = facts.withColumn("_spell", F.when(F.col(key).isin(hot), spell(F.col(at))).otherwise(0))
    if hot:
        first, last = facts.where(F.col(key).isin(hot)).agg(F.min("_spell"), F.max("_spell")).first()
        start = F.greatest(spell(F.col(valid_from)), F.lit(first))
        end = F.least(F.coalesce(spell(F.col(valid_to)), F.lit(last)), F.lit(last))
        spells = F.when(~F.col("_key").isin(hot), F.array(F.lit(0).cast("bigint"))).when(start <= end, F.sequence(start, end))
        held = held.withColumn("_held", F.explode(spells))
    else:
        held = held.withColumn("_held", F.lit(0))
    fits = ((F.col(key) == F.col("_key")) & (F.col("_spell") == F.col("_held")) & (F.col(at) >= F.col(valid_from))
            & (F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to))))
    return facts.join(held, fits, "left").drop("_key", "_spell", "_held", valid_from, valid_to)
