"""Views of the quote table by security: master data, liquidity, weekly bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_start
from marketlake.functions.numbers import text_to_double, text_to_long
from marketlake.operators.documents import HISTORY, classify
from marketlake.operators.latest import latest_rows
from marketlake.plans.feeds import load_board_snapshot, quote_rows
from marketlake.plans.market import QUOTE_KEY, current_quotes_all, keyed_quotes
from marketlake.session import read_table, run_folder, storage_root
from marketlake.sinks.files import staged
from marketlake.sinks.versions import publish


def security_master(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One row per security: name, main board, currency and trading span.

    The main board carries most of its quotes; name and currency are those of
    the latest quote there. Quotes are reduced to one row per security and
    board before anything else. Stored in the feeds' database, where a rerun
    replaces the table.
    """
    quotes = current_quotes_all(spark, tables_dir, ["shortname", "numtrades", "currencyid"])
    traded = F.when(text_to_double("numtrades") > 0, F.col("tradedate"))
    boards = quotes.groupBy("secid", "boardid").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct("shortname", "currencyid"), "tradedate").alias("latest"),
        F.min("tradedate").alias("first"), F.max("tradedate").alias("last"), F.collect_set(traded).alias("traded"))
    main = F.min_by(F.struct("boardid", "latest"), F.struct(-F.col("n"), F.col("boardid")))
    securities = boards.groupBy("secid").agg(
        main.alias("main"), F.count(F.lit(1)).alias("n_boards"), F.min("first").alias("first_quoted"),
        F.max("last").alias("last_quoted"),
        F.size(F.array_distinct(F.flatten(F.collect_list("traded")))).cast("bigint").alias("n_days_traded"))
    listed = load_board_snapshot(spark, tables_dir)
    if "boardid" in listed.columns and "title" in listed.columns:
        titles = listed.groupBy("boardid").agg(F.first("title").cast("string").alias("board_title"))
    else:
        titles = spark.createDataFrame([], "boardid string, board_title string")
    master = securities.join(titles, F.col("main.boardid") == titles["boardid"], "left").select(
        "secid", "main.latest.shortname", F.col("main.boardid").alias("main_board"), "board_title",
        "main.latest.currencyid", "n_boards", "first_quoted", "last_quoted", "n_days_traded")
    folder = publish(spark, {"security_master": (master, ("secid",))}, "exchange_feeds",
                     f"{storage_root(spark, root)}/marketlake/exchange_feeds/security_master")
    return spark.read.parquet(f"{folder}/security_master")


def security_liquidity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Securities ranked per month by median daily traded value, then by share of days traded.

    Days of the month without a quote of the security count as zero value.
    """
    quotes = current_quotes_all(spark, tables_dir, ["numtrades", "value"])
    daily = quotes.groupBy("secid", "tradedate").agg(
        F.coalesce(F.sum(text_to_double("value")), F.lit(0.0)).alias("value"),
        F.coalesce(F.max(text_to_double("numtrades") > 0), F.lit(False)).alias("traded"))
    days = daily.where("traded").select("tradedate").distinct()
    months = days.groupBy(month_start("tradedate").alias("month")).agg(F.count(F.lit(1)).cast("int").alias("n_days"))
    per_month = (daily.join(days, "tradedate", "left_semi")
                 .groupBy(month_start("tradedate").alias("month"), "secid")
                 .agg(F.collect_list("value").alias("v"), F.count_if("traded").alias("n_days_traded"))
                 .join(months, "month"))
    filled = F.sort_array(F.concat("v", F.array_repeat(F.lit(0.0), F.col("n_days") - F.size("v"))))
    middle = lambda shift: F.get("v", F.floor((F.col("n_days") - shift) / 2).cast("int"))
    ranked = per_month.withColumn("v", filled).select(
        "month", "secid", ((middle(1) + middle(0)) / 2).alias("median_value"), "n_days_traded",
        (F.col("n_days_traded") / F.col("n_days")).alias("share_traded"))
    order = Window.partitionBy("month").orderBy(F.desc("median_value"), F.desc("share_traded"), "secid")
    return ranked.select("month", "secid", F.row_number().over(order).alias("rank"),
                         "median_value", "n_days_traded", "share_traded")


def security_weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, high, low, close and totals per board, security and week (named by its Monday)."""
    prices = ["open", "high", "low", "close"]
    quotes = current_quotes_all(spark, tables_dir, [*prices, "volume", "value"]).select(
        "boardid", "secid", "tradedate", *[text_to_double(p).alias(p) for p in prices],
        text_to_long("volume").alias("volume"), text_to_double("value").alias("value"))
    return (quotes.dropna(subset=prices).groupBy("boardid", "secid", F.trunc("tradedate", "week").alias("week"))
            .agg(F.min_by("open", "tradedate").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "tradedate").alias("close"), F.sum("volume").alias("volume"),
                 F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_days")))


def security_delisting_report(spark: SparkSession, tables_dir: str, quiet_days: int = 14) -> DataFrame:
    """Securities without a quote on any board for more than ``quiet_days`` days, with their last trade and price.

    The last price is the close of the latest quote that has one; of several
    boards the one with most trades counts. Quotes come from both history
    folders, and where two are equally late, the main folder's replaces the other.
    """
    rows = reduce(DataFrame.unionByName, (
        quote_rows(classify(read_table(spark, tables_dir, table), HISTORY)).select(
            *QUOTE_KEY, "load_date", "numtrades", "close", "file_name", F.lit(rank).alias("rank"), "row_pos")
        for rank, table in enumerate(("growth_pages", HISTORY.table))))
    quotes = latest_rows(keyed_quotes(rows), QUOTE_KEY, ["load_date", "file_name", "rank", "row_pos"]).select(
        *QUOTE_KEY, text_to_double("numtrades").alias("trades"), text_to_double("close").alias("close"))
    latest = F.struct(-F.unix_date("tradedate"), -F.coalesce("trades", F.lit(0.0)), "boardid")
    priced = F.when(F.col("close").isNotNull(), latest)
    securities = staged(quotes.groupBy("secid").agg(
        F.max("tradedate").alias("last_quoted"), F.max(F.when(F.col("trades") > 0, F.col("tradedate"))).alias("last_traded"),
        F.min_by(F.struct("close", "boardid"), priced).alias("last"),
        F.size(F.collect_set("tradedate")).cast("bigint").alias("n_days_quoted")), run_folder(spark, "quoted-securities"))
    newest = securities.agg(F.max("last_quoted")).first()[0]
    return securities.where(F.datediff(F.lit(newest), "last_quoted") > quiet_days).select(
        "secid", "last_quoted", "last_traded", F.col("last.close").alias("last_price"), F.col("last.boardid").alias("last_board"),
        "n_days_quoted")
