"""Picking the current row per key.

All variants aggregate instead of ranking in a window: ``max_by`` over a
struct is combined map-side, so a key that holds a third of all rows is cut
down to one row per task before the shuffle, where a window would send all
of that key's rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: list[str], order: list[str | Column],
                extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.
    NULLs in ``order`` rank below any value. ``extra`` adds aggregates over
    all of the key's rows (for example a count)."""
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order_cols)).alias("_latest")]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, "_latest.*", *(extra or {}).keys())



def latest_by_column(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """As :func:`latest_rows` for a single, never-null ordering column, one
    ``max_by`` per column. With fixed-width columns every aggregation buffer
    is fixed-width too, so Spark runs a hash aggregate (no sort) and still
    combines map-side. Rows sharing a key and an ordering value must be
    identical copies, since each column is picked independently."""
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(c, order).alias(c) if c != order else F.max(c).alias(c) for c in payload]
    return df.groupBy(*keys).agg(*aggs)
