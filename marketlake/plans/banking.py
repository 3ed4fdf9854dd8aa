"""Banking analytics over the conformed warehouse tables.

Facts are large and may carry a hot key (a settlement account holds about a
tenth of all transactions), so every query aggregates facts to its output
grain, or to a per-key summary, before joining dimensions; a hot account
then reaches any join as a handful of rows. Dimension joins are left to
Spark's size-checked broadcast and adaptive skew handling.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import date_from_id, month_start, utc_day
from marketlake.operators.conform import with_failures
from marketlake.operators.joins import hot_keys, salted_join
from marketlake.operators.latest import latest_rows
from marketlake.plans.warehouse import TABLES, load_table
from marketlake.session import read_table

PERIOD_END = date(2024, 12, 31)


def _dated(df: DataFrame) -> DataFrame:
    """Rows with ``date`` read from ``date_id``; unreal days are left out."""
    return df.withColumn("date", date_from_id("date_id")).where(F.col("date").isNotNull())


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dated(load_table(spark, tables_dir, "fact_transactions"))


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dated(load_table(spark, tables_dir, "fact_payments"))


def daily_transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum of transactions per day, currency and channel."""
    return transactions(spark, tables_dir).groupBy("date", "currency_id", "channel_id").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_amount"))


def region_monthly_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly turnover per region and currency, through the branch of each
    transaction. Facts are summed per month, branch and currency first."""
    per_branch = (transactions(spark, tables_dir)
                  .groupBy(month_start("date").alias("month"), "branch_id", "currency_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    branches = load_table(spark, tables_dir, "dim_branch").select("branch_id", F.col("region_id").alias("_r"))
    regions = load_table(spark, tables_dir, "dim_region")
    joined = (per_branch.join(branches, "branch_id", "left")
              .join(regions, F.col("_r") == F.col("region_id"), "left"))
    return joined.groupBy("month", "region_id", "currency_id").agg(
        F.first("region_name", ignorenulls=True).alias("region_name"),
        F.sum("n").cast("bigint").alias("n_transactions"), F.sum("s").alias("total_amount"))


def customer_monthly_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payments per customer and currency via the paying account."""
    per_account = (payments(spark, tables_dir)
                   .groupBy("account_id", month_start("date").alias("month"), "currency_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    owners = load_table(spark, tables_dir, "dim_account").select("account_id", "customer_id")
    return (per_account.join(owners, "account_id")
            .groupBy("customer_id", "month", "currency_id")
            .agg(F.sum("n").cast("bigint").alias("n_payments"), F.sum("s").alias("total_amount")))


def merchant_category_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per merchant category and currency; unknown merchants
    fall in a NULL category."""
    per_merchant = (payments(spark, tables_dir)
                    .groupBy(month_start("date").alias("month"), "merchant_id", "currency_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    cats = load_table(spark, tables_dir, "dim_merchant").select("merchant_id", "merchant_category")
    return (per_merchant.join(cats, "merchant_id", "left")
            .groupBy("month", "merchant_category", "currency_id")
            .agg(F.sum("n").cast("bigint").alias("n_payments"),
                 F.countDistinct("merchant_id").alias("n_merchants"),
                 F.sum("s").alias("total_amount")))


def top_merchants_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` merchants with most payments each month (ties by id)."""
    counts = (payments(spark, tables_dir)
              .groupBy(month_start("date").alias("month"), "merchant_id")
              .agg(F.count(F.lit(1)).alias("n_payments")))
    w = Window.partitionBy("month").orderBy(F.desc("n_payments"), "merchant_id")
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = load_table(spark, tables_dir, "dim_merchant").select("merchant_id", "merchant_name")
    return top.join(names, "merchant_id", "left").select(
        "month", "rank", "merchant_id", "merchant_name", "n_payments")


def account_balance_end_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last snapshot per account and day (ties by the larger balance id),
    over the snapshots the balance fact accepts."""
    checked = with_failures(read_table(spark, tables_dir, "bank_balances"), TABLES["fact_balances"],
                            keep=("snapshot_at",))
    ok = checked.where(F.size("_failed") == 0).drop("_failed")
    return latest_rows(ok.select("account_id", "date_id", "balance_amount", "currency_id",
                                 "snapshot_at", "balance_id"),
                       ["account_id", "date_id"], ["snapshot_at", "balance_id"],
                       extra={"n_snapshots": F.count(F.lit(1))}
                       ).select("account_id", "date_id", "balance_amount", "currency_id",
                                "n_snapshots")


def account_balance_daily_filled(spark: SparkSession, tables_dir: str,
                                 end: date = PERIOD_END) -> DataFrame:
    """A balance for every day from an account's first end-of-day row to
    ``end``, carrying the last known balance over days without one. Each
    observed day is expanded to the days until the next observation, so the
    window holds one row per observed day, never one per filled day."""
    eod = _dated(account_balance_end_of_day(spark, tables_dir)).where(F.col("date") <= F.lit(end))
    w = Window.partitionBy("account_id").orderBy("date")
    upto = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.lit(end))
    spans = eod.select("account_id", "date", "balance_amount", "currency_id", upto.alias("_upto"))
    return spans.select("account_id", F.explode(F.sequence("date", "_upto")).alias("day"),
                        "balance_amount", "currency_id", "date").select(
        "account_id", "day", "balance_amount", "currency_id",
        (F.col("day") == F.col("date")).alias("is_observed"))


def monthly_fees_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fee count and amount per fee type, compared trimmed and
    lower-cased."""
    fees = _dated(load_table(spark, tables_dir, "fact_fees"))
    return (fees.groupBy(month_start("date").alias("month"),
                         F.lower(F.trim("fee_type")).alias("fee_type"))
            .agg(F.count(F.lit(1)).alias("n_fees"), F.sum("fee_amount").alias("total_fee")))


def closed_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions booked after their account's closing date. The output
    is per transaction, so nothing can be summed first; accounts that carry
    a large share of all transactions are salted across tasks instead."""
    closed = (load_table(spark, tables_dir, "dim_account").where(F.col("close_date").isNotNull())
              .select("account_id", "close_date"))
    facts = transactions(spark, tables_dir).select("transaction_id", "account_id", "date", "amount")
    # hot accounts are counted on the raw extract: one narrow column, no dedup
    hot = hot_keys(read_table(spark, tables_dir, "bank_transactions").select("account_id"), "account_id")
    return (salted_join(facts, closed, "account_id", hot=hot, salt_by="transaction_id")
            .where(F.col("close_date") < F.col("date"))
            .select("transaction_id", "account_id", "date", "close_date",
                    F.datediff("date", "close_date").alias("days_after_close"), "amount"))


def rolling_30_day_account_spend(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-day payment count and amount per account and
    currency on each day with a payment. Payments are summed per day first,
    so a window partition holds at most one row per calendar day."""
    daily = (payments(spark, tables_dir).groupBy("account_id", "currency_id", "date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    w = (Window.partitionBy("account_id", "currency_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("account_id", "currency_id", "date",
                        F.sum("n").over(w).cast("bigint").alias("n_payments_30d"),
                        F.sum("s").over(w).alias("amount_30d"))


def account_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, day and currency: count, sum, max and distinct
    merchants. Counts and sums combine map-side; the distinct count first
    groups by merchant too, which splits a hot account across tasks."""
    return transactions(spark, tables_dir).groupBy("account_id", "date", "currency_id").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"), F.countDistinct("merchant_id").alias("n_merchants"))


AGE_BANDS = [(25, "under_25"), (35, "25_34"), (45, "35_44"), (55, "45_54"), (65, "55_64")]


def age_on(day, birth):
    """Whole years completed on ``day`` by someone born on ``birth``."""
    d, b = F.col(day), F.col(birth)
    before_birthday = ((F.month(d) < F.month(b))
                       | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))))
    return F.year(d) - F.year(b) - before_birthday.cast("int")


def customer_age_band_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly payments per age band (age on the payment day) and currency."""
    per_day = (payments(spark, tables_dir).groupBy("account_id", "date", "currency_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    owners = load_table(spark, tables_dir, "dim_account").select("account_id", "customer_id")
    births = load_table(spark, tables_dir, "dim_customer").select("customer_id", "birth_date")
    joined = per_day.join(owners, "account_id").join(births, "customer_id")
    age = age_on("date", "birth_date")
    band = F.when(age < AGE_BANDS[0][0], AGE_BANDS[0][1])
    for upper, name in AGE_BANDS[1:]:
        band = band.when(age < upper, name)
    band = band.otherwise("65_plus")
    return (joined.groupBy(month_start("date").alias("month"), band.alias("age_band"), "currency_id")
            .agg(F.countDistinct("customer_id").alias("n_customers"),
                 F.sum("n").cast("bigint").alias("n_payments"), F.sum("s").alias("total_amount")))


def approx_distinct_payers_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying accounts per merchant and month (about 1%
    relative error); exact payment counts."""
    return (payments(spark, tables_dir)
            .groupBy("merchant_id", month_start("date").alias("month"))
            .agg(F.approx_count_distinct("account_id", 0.01).alias("n_accounts"),
                 F.count(F.lit(1)).alias("n_payments")))


def approx_payment_amount_quantiles(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per channel and
    currency; sketches merge map-side, so a hot group costs no more."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (load_table(spark, tables_dir, "fact_payments")
            .groupBy("channel_id", "currency_id")
            .agg(F.count(F.lit(1)).alias("n_payments"), q.alias("q"))
            .select("channel_id", "currency_id", "n_payments", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def employee_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly transactions per employee and how many were booked outside
    the employee's own branch (NULL when the employee is unknown). Facts
    are counted per employee, month, branch and customer before the staff
    join, so a busy employee reaches the join as few rows."""
    staff = load_table(spark, tables_dir, "dim_employee").select(
        "employee_id", F.col("branch_id").alias("_home"))
    grains = (transactions(spark, tables_dir)
              .groupBy("employee_id", month_start("date").alias("month"), "branch_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    t = grains.join(staff, "employee_id", "left")
    return t.groupBy("employee_id", "month").agg(
        F.sum("_n").cast("bigint").alias("n_transactions"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.sum(F.when(F.col("branch_id") != F.col("_home"), F.col("_n"))
              .when(F.col("_home").isNotNull(), F.lit(0))).cast("bigint").alias("n_other_branch"))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per customer. Each fact is reduced to one row per
    account or customer before it meets the customer list."""
    customers = load_table(spark, tables_dir, "dim_customer").select("customer_id")
    accounts = load_table(spark, tables_dir, "dim_account").select("account_id", "customer_id", "status")
    eod = account_balance_end_of_day(spark, tables_dir)
    latest_balance = latest_rows(eod.select("account_id", "date_id", "balance_amount"),
                                 ["account_id"], ["date_id"])
    pays = (load_table(spark, tables_dir, "fact_payments").groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("_np"), F.sum("amount").alias("_sp")))
    per_account = (accounts.join(latest_balance, "account_id", "left").join(pays, "account_id", "left")
                   .groupBy("customer_id").agg(
                       F.count(F.lit(1)).alias("n_accounts"),
                       F.sum((F.col("status") == "open").cast("bigint")).alias("n_open_accounts"),
                       F.sum("balance_amount").alias("latest_balance_total"),
                       F.sum("_np").alias("n_payments"), F.sum("_sp").alias("payments_total")))
    txns = (load_table(spark, tables_dir, "fact_transactions").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_transactions")))
    out = customers.join(per_account, "customer_id", "left").join(txns, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"),
        F.coalesce("n_open_accounts", F.lit(0)).cast("bigint").alias("n_open_accounts"),
        "latest_balance_total",
        F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
        "payments_total")


LATENESS_BANDS = [(3600, "under_1h"), (86400, "1h_24h"), (259200, "1d_3d")]


def late_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late transaction records arrive, per booking day and band."""
    t = read_table(spark, tables_dir, "bank_transactions")
    micros = F.unix_micros("received_at") - F.unix_micros("booked_at")
    band = F.when(micros < LATENESS_BANDS[0][0] * 1_000_000, LATENESS_BANDS[0][1])
    for secs, name in LATENESS_BANDS[1:]:
        band = band.when(micros < secs * 1_000_000, name)
    band = band.otherwise("over_3d")
    return (t.select(utc_day("booked_at").alias("day"), band.alias("band"), micros.alias("_us"))
            .groupBy("day", "band")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.max("_us") / 1_000_000).cast("bigint").alias("max_delay_seconds")))


def dormant_accounts(spark: SparkSession, tables_dir: str, as_of: date = PERIOD_END,
                     window_days: int = 90) -> DataFrame:
    """Open accounts with no transaction or payment in the last
    ``window_days`` days up to ``as_of``."""
    def last_seen(df: DataFrame) -> DataFrame:
        return (df.where(F.col("date") <= F.lit(as_of)).groupBy("account_id")
                .agg(F.max("date").alias("_d")))
    seen = (last_seen(transactions(spark, tables_dir)).unionByName(last_seen(payments(spark, tables_dir)))
            .groupBy("account_id").agg(F.max("_d").alias("last_activity_date")))
    opened = load_table(spark, tables_dir, "dim_account").where(F.col("status") == "open")
    cutoff = F.date_sub(F.lit(as_of), window_days)
    return (opened.join(seen, "account_id", "left")
            .where(F.col("last_activity_date").isNull() | (F.col("last_activity_date") <= cutoff))
            .select("account_id", "customer_id", "last_activity_date",
                    F.datediff(F.lit(as_of), "last_activity_date").alias("days_inactive")))


def transaction_type_monthly_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count, amount and count share of each transaction type per
    currency; shares are taken over the month's and currency's total."""
    per_type = (transactions(spark, tables_dir)
                .groupBy(month_start("date").alias("month"), "transaction_type_id", "currency_id")
                .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_amount")))
    names = load_table(spark, tables_dir, "dim_transaction_type").select(
        "transaction_type_id", F.col("name").alias("type_name"))
    w = Window.partitionBy("month", "currency_id")
    return (per_type.join(names, "transaction_type_id", "left")
            .select("month", "transaction_type_id", "currency_id", "type_name", "n_transactions",
                    "total_amount",
                    (F.col("n_transactions") / F.sum("n_transactions").over(w)).alias("share")))


def customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer with its validity interval."""
    rows = (read_table(spark, tables_dir, "bank_customers")
            .where(F.col("customer_id").between(0, 4294967295))
            .dropDuplicates(["customer_id", "updated_at"]))
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    nxt = F.lead("updated_at").over(w)
    return rows.select("customer_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
                       nxt.isNull().alias("is_current"), "full_name", "birth_date", "gender",
                       "registration_dt", "customer_group")
