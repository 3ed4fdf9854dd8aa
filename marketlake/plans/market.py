"""Market analytics over the loaded feeds.

Loaded rows are append-only and may repeat or correct each other; the
"current" tables keep one row per natural key. Everything downstream reads
the current tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start, parse_date
from marketlake.functions.numbers import text_to_double, text_to_int, text_to_long
from marketlake.operators.latest import latest_rows
from marketlake.plans.feeds import (HISTORY_COLUMNS, LINEAGE, load_market_aggregates_rows,
                                    load_quote_history_rows)
from marketlake.sinks.keyed import merge_latest

QUOTE_KEY = ["boardid", "secid", "tradedate"]
AGGREGATE_KEY = ["market_name", "secid", "tradedate"]
UPSERT_QUOTE_COLUMNS = ["boardid", "secid", "tradedate", "load_date", "shortname", "numtrades",
                        "value", "open", "low", "high", "close", "volume", "waprice", "currencyid"]
UPSERT_AGGREGATE_COLUMNS = ["market_name", "secid", "tradedate", "market_title", "engine", "value",
                            "volume", "numtrades", "updated_at", "load_date"]


# ----------------------------------------------------------------- quotes

def keyed_quotes(rows: DataFrame) -> DataFrame:
    """Loaded quote rows with ``tradedate`` read as a date; rows without a
    readable day, board or security cannot be keyed and are left out."""
    return (rows.withColumn("tradedate", parse_date("tradedate"))
            .where(F.col("tradedate").isNotNull() & F.col("boardid").isNotNull()
                   & F.col("secid").isNotNull()))


def current_quotes(rows: DataFrame) -> DataFrame:
    """One row per board, security and trading day: the latest load day
    wins (a late correction replaces the original), then the last row in
    document order, pages ordered by file name. Keys match exactly."""
    return latest_rows(keyed_quotes(rows), QUOTE_KEY, ["load_date", *LINEAGE])


NUMERIC_QUOTE_COLUMNS = ["numtrades", "value", "volume", "close"]


def current_quotes_all(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current quotes with lineage and all loaded columns, or only
    ``columns`` besides the key: unneeded columns are dropped before the
    shuffle that picks the current row."""
    rows = load_quote_history_rows(spark, tables_dir)
    if columns is not None:
        rows = rows.select(*QUOTE_KEY, "load_date", *columns, *LINEAGE)
    return current_quotes(rows)


def quote_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed quote table: one current row per board, security and day."""
    kept = [c for c in UPSERT_QUOTE_COLUMNS if c not in (*QUOTE_KEY, "load_date")]
    return current_quotes_all(spark, tables_dir, kept).select(*UPSERT_QUOTE_COLUMNS)


def numeric_quotes(current: DataFrame) -> DataFrame:
    """Current quotes with the numbers analytics use read from text."""
    return current.select(*QUOTE_KEY, *[text_to_double(c).alias(c) for c in NUMERIC_QUOTE_COLUMNS])


def typed_quotes(current: DataFrame) -> DataFrame:
    """Current quotes with proper types: key, the two text columns, then
    every numeric column in feed order; counts are whole numbers, prices
    and amounts doubles."""
    whole = {"numtrades": text_to_long, "volume": text_to_long, "tradingsession": text_to_int}
    text = ["shortname", "currencyid"]
    numeric = [c for c in HISTORY_COLUMNS if c not in QUOTE_KEY and c not in text]
    return current.select(*QUOTE_KEY, *text,
                          *[(whole[c](c) if c in whole else text_to_double(c)).alias(c) for c in numeric])


def typed_quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_quotes(current_quotes_all(spark, tables_dir))


def quote_price_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quotes whose prices contradict each other. A rule is checked
    only when all of its prices are present."""
    q = typed_quote_history(spark, tables_dir)
    low, high, op, close = F.col("low"), F.col("high"), F.col("open"), F.col("close")
    rules = [
        ("low_above_high", low.isNotNull() & high.isNotNull() & (low > high)),
        ("open_outside", op.isNotNull() & low.isNotNull() & high.isNotNull() & ((op < low) | (op > high))),
        ("close_outside", close.isNotNull() & low.isNotNull() & high.isNotNull()
         & ((close < low) | (close > high))),
        ("priced_without_trades", (F.col("numtrades") == 0) & close.isNotNull()),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (q.select(*QUOTE_KEY, failed.alias("failed"))
            .where(F.size("failed") > 0))


def security_daily_returns_of(nq: DataFrame) -> DataFrame:
    w = Window.partitionBy("boardid", "secid").orderBy("tradedate")
    priced = nq.where(F.col("close").isNotNull())
    prev = F.lag("close").over(w)
    return (priced.select(*QUOTE_KEY, "close", prev.alias("prev_close"))
            .withColumn("ret", F.when(F.col("prev_close") != 0,
                                      F.col("close") / F.col("prev_close") - 1)))


def security_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return per board and security, in trading-day order.
    Windows partition by security, so a partition holds at most one row
    per trading day of one security."""
    current = current_quotes_all(spark, tables_dir, NUMERIC_QUOTE_COLUMNS)
    return security_daily_returns_of(numeric_quotes(current))


def security_moving_average(spark: SparkSession, tables_dir: str, days: int = 20) -> DataFrame:
    """Average close over each priced day and up to ``days - 1`` before it."""
    nq = numeric_quotes(current_quotes_all(spark, tables_dir, NUMERIC_QUOTE_COLUMNS)).where(
        F.col("close").isNotNull())
    w = Window.partitionBy("boardid", "secid").orderBy("tradedate").rowsBetween(-(days - 1), 0)
    return nq.select(*QUOTE_KEY, F.avg("close").over(w).alias("avg_close"),
                     F.count("close").over(w).cast("int").alias("n_points"))


def security_monthly_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price per board, security and month."""
    nq = numeric_quotes(current_quotes_all(spark, tables_dir, NUMERIC_QUOTE_COLUMNS))
    traded = nq.where(F.col("value").isNotNull() & (F.col("volume") > 0))
    return (traded.groupBy("boardid", "secid", month_start("tradedate").alias("month"))
            .agg(F.sum("value").alias("total_value"),
                 F.sum("volume").cast("bigint").alias("total_volume"))
            .withColumn("vwap", F.col("total_value") / F.col("total_volume")))


def top_securities_by_value(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` quote rows with the largest value on each trading day.
    The rank filter is pushed below the shuffle as a per-task group limit,
    so each task forwards at most ``k`` rows per day."""
    nq = numeric_quotes(current_quotes_all(spark, tables_dir, NUMERIC_QUOTE_COLUMNS)).where(
        F.col("value").isNotNull())
    w = Window.partitionBy("tradedate").orderBy(F.desc("value"), "boardid", "secid")
    return (nq.select("tradedate", F.row_number().over(w).alias("rank"), "boardid", "secid", "value")
            .where(F.col("rank") <= k))


def security_return_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of daily returns per security."""
    rets = security_daily_returns(spark, tables_dir).where(F.col("ret").isNotNull())
    return rets.groupBy("boardid", "secid").agg(
        F.count("ret").alias("n_returns"), F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("volatility"))


def late_quote_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded quote rows whose trading day is before the document's day."""
    rows = load_quote_history_rows(spark, tables_dir).withColumn("tradedate", parse_date("tradedate"))
    return (rows.where(F.col("tradedate") < F.col("load_date"))
            .select("load_date", "tradedate", "boardid", "secid",
                    F.datediff("load_date", "tradedate").alias("days_late")))


def approx_distinct_securities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct securities per board and trading day (HyperLogLog,
    about 1% relative error); sketches merge map-side, so no security list
    is ever gathered in one place."""
    rows = keyed_quotes(load_quote_history_rows(spark, tables_dir))
    return rows.groupBy("tradedate", "boardid").agg(
        F.approx_count_distinct("secid", 0.01).alias("n_securities"))


# ------------------------------------------------------------- aggregates

def current_aggregates(rows: DataFrame) -> DataFrame:
    """One row per market, security and trading day: latest ``updated_at``
    (unknown ranks lowest), then latest load day, then last in document
    order with pages ordered by file name."""
    keyed = rows.where(F.col("market_name").isNotNull() & F.col("secid").isNotNull()
                       & F.col("tradedate").isNotNull())
    return latest_rows(keyed, AGGREGATE_KEY, ["updated_at", "load_date", *LINEAGE])


def market_aggregates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_aggregates(load_market_aggregates_rows(spark, tables_dir)).select(
        *UPSERT_AGGREGATE_COLUMNS)


def turnover(current: DataFrame) -> DataFrame:
    """Totals per trading day and market; a sum over only NULLs is NULL."""
    return current.groupBy("tradedate", "market_name").agg(
        F.sum("value").alias("total_value"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.sum("numtrades").cast("bigint").alias("total_trades"),
        F.countDistinct("secid").alias("n_securities"))


def daily_market_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover(market_aggregates_upsert(spark, tables_dir))


def approx_value_quantiles_by_market(spark: SparkSession, tables_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value per market; the
    answer is an input value whose rank is within n/accuracy of the exact."""
    cur = market_aggregates_upsert(spark, tables_dir).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (cur.groupBy("market_name").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
            .select("market_name", "n_rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def history_aggregates_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traded value per security and day in the two feeds, side by side.
    Both sides are summed to one row per key before the full outer join."""
    hist = (numeric_quotes(current_quotes_all(spark, tables_dir, NUMERIC_QUOTE_COLUMNS))
            .groupBy("secid", "tradedate").agg(F.sum("value").alias("history_value"),
                                                F.lit(True).alias("_h")))
    aggs = (market_aggregates_upsert(spark, tables_dir)
            .groupBy("secid", "tradedate").agg(F.sum("value").alias("aggregates_value"),
                                                F.lit(True).alias("_a")))
    joined = hist.join(aggs, ["secid", "tradedate"], "full_outer")
    presence = (F.when(F.col("_h").isNotNull() & F.col("_a").isNotNull(), "both")
                 .when(F.col("_h").isNotNull(), "history_only").otherwise("aggregates_only"))
    return joined.select("secid", "tradedate", "history_value", "aggregates_value",
                         (F.col("history_value") - F.col("aggregates_value")).alias("diff"),
                         presence.alias("presence"))


# ------------------------------------------------------------ stored upserts

def upsert_quotes(rows: DataFrame, path: str) -> None:
    """Merge loaded quote rows (with lineage) into the keyed quote table at
    ``path``, partitioned by trading day; later loads replace earlier ones
    and a rerun with the same rows changes nothing."""
    merge_latest(keyed_quotes(rows), path, QUOTE_KEY, ["load_date", *LINEAGE], "tradedate")


def upsert_aggregates(rows: DataFrame, path: str) -> None:
    """Merge loaded aggregate rows (with lineage) into the keyed aggregates
    table at ``path``, partitioned by trading day."""
    keyed = rows.where(F.col("market_name").isNotNull() & F.col("secid").isNotNull()
                       & F.col("tradedate").isNotNull())
    merge_latest(keyed, path, AGGREGATE_KEY, ["updated_at", "load_date", *LINEAGE], "tradedate")
