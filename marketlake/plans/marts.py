"""Reporting tables over the loaded warehouse."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import date_from_id, month_start, utc_day
from marketlake.operators.conform import accepted, with_failures
from marketlake.operators.joins import as_of_join, hot_keys, salted_join
from marketlake.plans.banking import (account_balance_daily_filled, customer_360, customer_version_history,
                                      transactions)
from marketlake.plans.warehouse import DATABASE, TABLES, current_transactions, load_table, warehouse_root
from marketlake.session import read_table, run_folder
from marketlake.sinks.files import staged
from marketlake.sinks.versions import publish

FACT_COLUMNS = [c for c in TABLES["fact_transactions"].names if c != "transaction_id"]


def transaction_mart(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every accepted transaction with its dimensions' names, its fees and the
    customer's group when it was booked.

    Transactions are read once; their accepted fees are summed on their own row.
    Stored in the warehouse database, where a rerun replaces the table.
    """
    spec = TABLES["fact_transactions"]
    current = current_transactions(spark, tables_dir, [*FACT_COLUMNS, "booked_at", "fees"])
    fees = F.filter("fees", lambda f: (f["fee_id"] >= 0) & f["fee_amount"].isNotNull() & f["fee_type"].isNotNull())
    total = F.aggregate(fees, F.lit(0.0), lambda sum_, f: sum_ + f["fee_amount"])
    facts = staged(accepted(with_failures(current.withColumn("total_fee", F.coalesce(total, F.lit(0.0))), spec,
                                          keep=("booked_at", "total_fee")), spec, keep=("booked_at", "total_fee")),
                   run_folder(spark, "mart-transactions"))

    def named(table: str, key: str, **columns: str) -> DataFrame:
        return load_table(spark, tables_dir, table).select(key, *[F.col(c).alias(n) for n, c in columns.items()])

    groups = customer_version_history(spark, tables_dir).select("customer_id", "valid_from", "valid_to", "customer_group")
    out = as_of_join(facts, groups, "customer_id", "booked_at")
    out = salted_join(out, named("dim_account", "account_id", account_type="account_type"), "account_id", "left",
                      hot=hot_keys(facts, "account_id"), salt_by="transaction_id")
    # Transactions without a merchant match none: they get keys of their own and spread over all tasks.
    nobody = -1 - F.pmod(F.xxhash64("transaction_id"), F.lit(10_000))
    out = salted_join(out.withColumn("merchant_id", F.coalesce("merchant_id", nobody)),
                      named("dim_merchant", "merchant_id", merchant_name="merchant_name", merchant_category="merchant_category"),
                      "merchant_id", "left", hot=hot_keys(facts.where("merchant_id is not null"), "merchant_id"),
                      salt_by="transaction_id")
    branches = named("dim_branch", "branch_id", branch_name="branch_name", region_id="region_id").join(
        named("dim_region", "region_id", region_name="region_name"), "region_id", "left").drop("region_id")
    for dimension, key in (
            (named("dim_transaction_type", "transaction_type_id", type_name="name"), "transaction_type_id"),
            (named("dim_currency", "currency_id", currency_code="currency_code"), "currency_id"),
            (named("dim_channel", "channel_id", channel_name="channel_name"), "channel_id"),
            (branches, "branch_id"),
            (named("dim_employee", "employee_id", employee_name="full_name"), "employee_id")):
        out = out.join(dimension, key, "left")
    mart = out.select("transaction_id", date_from_id("date_id").alias("date"), "amount", "total_fee", "account_type",
                      "customer_group", "type_name", "currency_code", "channel_name", "branch_name", "region_name",
                      "employee_name", "merchant_name", "merchant_category")
    folder = publish(spark, {"transaction_mart": (mart, ("transaction_id",))}, DATABASE,
                     f"{warehouse_root(spark, DATABASE, root)}/transaction_mart")
    return spark.read.parquet(f"{folder}/transaction_mart")


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and currency: transaction totals at the month's close and now, and what changed.

    A version stood at its month's close if it had arrived by then and the
    next one had not; it stands now if there is no next one.
    """
    versions = (read_table(spark, tables_dir, "bank_transactions")
                .select("transaction_id", *FACT_COLUMNS, "received_at")
                .dropDuplicates(["transaction_id", "received_at"])
                .withColumn("next_at", F.lead("received_at").over(
                    Window.partitionBy("transaction_id").orderBy("received_at"))))
    accepted = (with_failures(versions, TABLES["fact_transactions"], keep=("received_at", "next_at"))
                .where(F.size("_failed") == 0).withColumn("month", month_start(date_from_id("date_id")))
                .where("month is not null"))
    closed_on = F.add_months("month", 1)
    at_close = (utc_day("received_at") < closed_on) & (F.col("next_at").isNull() | (utc_day("next_at") >= closed_on))
    states = (accepted.withColumn("closed", at_close).withColumn("now", F.col("next_at").isNull())
              .where("closed or now").groupBy("transaction_id", "month", "currency_id")
              .agg(F.max(F.when(F.col("closed"), F.col("amount"))).alias("before"),
                   F.max(F.when(F.col("now"), F.col("amount"))).alias("after")))
    before, after = F.col("before"), F.col("after")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return states.groupBy("month", "currency_id").agg(
        F.count(before).alias("n_at_close"), total(before).alias("amount_at_close"),
        F.count(after).alias("n_now"), total(after).alias("amount_now"),
        F.count_if(before.isNull()).alias("n_added"), F.count_if(after.isNull()).alias("n_removed"),
        F.count_if(before != after).alias("n_changed"))


def unusual_transaction_alerts(spark: SparkSession, tables_dir: str, days: int = 90, deviations: float = 4.0,
                               least: int = 10) -> DataFrame:
    """Transactions far above what their account moved in the ``days`` before.

    The baseline window runs over daily sums, so an account has one row per
    day in it, however many transactions it makes. Amounts are summed as
    decimals: a deviation is a small difference of large sums, which doubles
    would lose where amounts are high and alike.
    """
    facts = transactions(spark, tables_dir).select("transaction_id", "account_id", "currency_id", "date", "amount")
    keys = ["account_id", "currency_id", "date"]
    exact = F.col("amount").cast("decimal(18,4)")
    daily = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(exact).alias("s"), F.sum(exact * exact).alias("q"))
    past = Window.partitionBy("account_id", "currency_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    n, s, q = (F.sum(c).over(past) for c in ("n", "s", "q"))
    sums = daily.select(*keys, n.alias("n_baseline"), s.alias("s"), q.alias("q")).where(F.col("n_baseline") >= least)
    mean = F.col("s").cast("double") / F.col("n_baseline")
    spread = F.col("n_baseline").cast("decimal(18,0)") * F.col("q") - F.col("s") * F.col("s")
    variance = spread.cast("double") / F.col("n_baseline") / (F.col("n_baseline") - 1)
    limits = sums.select(*keys, "n_baseline", mean.alias("mean_baseline"),
                         (mean + deviations * F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("limit_amount"))
    return facts.join(limits, keys).where(F.col("amount") >= F.col("limit_amount") + 0.01).select(
        "transaction_id", *keys, "amount", "n_baseline", "mean_baseline", "limit_amount")


def account_balance_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end, lowest and mean daily balance per account, month and currency."""
    daily = account_balance_daily_filled(spark, tables_dir)
    return daily.groupBy("account_id", month_start("day").alias("month"), "currency_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max(F.when(F.col("day") == F.last_day("day"), F.col("balance_amount"))).alias("month_end_balance"),
        F.min("balance_amount").alias("min_balance"), F.avg("balance_amount").alias("avg_balance"))


SEGMENT_MEASURES = ("n_transactions", "payments_total", "latest_balance_total")


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 5, path: str | None = None) -> DataFrame:
    """Customers in ``k`` behaviour segments by activity, spending and balance.

    Measures are taken as signed logarithms and scaled alike before k-means.
    Each segment's size and the means of its measures as they are go to ``path``;
    without customers that table is empty.
    """
    root = run_folder(spark, "segments")
    value = lambda m: F.coalesce(F.col(m).cast("double"), F.lit(0.0))
    measures = staged(customer_360(spark, tables_dir).select("customer_id", *[value(m).alias(m) for m in SEGMENT_MEASURES]),
                      f"{root}/measures")
    logs = {m: F.signum(m) * F.log1p(F.abs(m)) for m in SEGMENT_MEASURES}
    stats = measures.agg(*[f(c).alias(f"{name}_{m}") for m, c in logs.items()
                           for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()

    def described(segments: DataFrame) -> DataFrame:
        (segments.join(measures, "customer_id").groupBy("segment")
         .agg(F.count(F.lit(1)).alias("n_customers"), *[F.avg(m).alias(m) for m in SEGMENT_MEASURES])
         .write.mode("overwrite").parquet(path or f"{root}/segments"))
        return segments

    if stats[0] is None:
        return described(measures.select("customer_id", F.lit(1).alias("segment")))
    scaled = measures.select("customer_id", *[
        ((c - stats[f"mean_{m}"]) / (stats[f"sd_{m}"] or 1.0)).alias(m) for m, c in logs.items()])
    points = VectorAssembler(inputCols=list(SEGMENT_MEASURES), outputCol="point").transform(scaled)
    models = [KMeans(k=k, featuresCol="point", predictionCol="cluster", maxIter=100, tol=1e-6, seed=seed).fit(points)
              for seed in (1, 2, 3)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return described(best.transform(points).select("customer_id", (F.col("cluster") + 1).alias("segment")))
