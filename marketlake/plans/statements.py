"""Monthly account statements over the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import date_from_id, month_start
from marketlake.operators.conform import accepted, with_failures
from marketlake.operators.numbering import number_rows
from marketlake.plans.banking import account_balance_daily_filled
from marketlake.plans.warehouse import DATABASE, TABLES, current_with_fees, fees_of, load_table, warehouse_root
from marketlake.session import run_folder
from marketlake.sinks.files import staged
from marketlake.sinks.versions import publish

# Order of the entry types within a day.
ENTRY_TYPES = ["transaction", "fee", "payment"]


def account_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated transaction, fee and payment as one entry of its account.

    ``kind`` is the place of its type in ``ENTRY_TYPES``. A fee has the currency
    of its transaction, which it finds on the transaction's own row; null where
    that transaction was refused.
    """
    fact, fee = TABLES["fact_transactions"], TABLES["fact_fees"]
    checked = staged(with_failures(current_with_fees(spark, tables_dir), fact, keep=("fees",)),
                     run_folder(spark, "statement-transactions"))
    currency = F.when(F.size("_failed") == 0, F.col("currency_id")).alias("parent_currency")
    fees = with_failures(fees_of(checked.select("*", currency), "parent_currency"), fee, keep=("parent_currency",))

    def entries(kind: int, rows: DataFrame, entry_id: str, amount: str, currency_id: str) -> DataFrame:
        return rows.select("account_id", date_from_id("date_id").alias("date"), F.lit(kind).alias("kind"),
                           F.col(entry_id).cast("decimal(20,0)").alias("entry_id"), F.col(amount).alias("amount"),
                           F.col(currency_id).cast("bigint").alias("currency_id"))

    return (entries(0, accepted(checked, fact), "transaction_id", "amount", "currency_id")
            .unionByName(entries(1, accepted(fees, fee, keep=("parent_currency",)), "fee_id", "fee_amount", "parent_currency"))
            .unionByName(entries(2, load_table(spark, tables_dir, "fact_payments"), "payment_id", "amount", "currency_id"))
            .where(F.col("date").isNotNull()))


def monthly_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and month: the balance on the day before it and on its last day, null where unknown."""
    ends = account_balance_daily_filled(spark, tables_dir).where(F.col("day") == F.last_day("day"))
    month = month_start("day")
    sides = ends.select("account_id", F.explode(F.array(
        F.struct(month.alias("month"), F.lit(None).cast("double").alias("opening"), F.col("balance_amount").alias("closing")),
        F.struct(F.add_months(month, 1).alias("month"), F.col("balance_amount").alias("opening"),
                 F.lit(None).cast("double").alias("closing")))).alias("side"))
    return sides.groupBy("account_id", "side.month").agg(
        F.max("side.opening").alias("opening_balance"), F.max("side.closing").alias("closing_balance"))


def account_statements(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every account's entries by month, numbered in order, with the month's opening and closing balance.

    Stored in the warehouse database sorted by account, so that one account's
    statements are read without the others'. A rerun replaces the table.
    """
    entries = account_entries(spark, tables_dir).withColumn("month", month_start("date"))
    lines = number_rows(entries, ["account_id", "month"], ["date", "kind", "entry_id", "amount", "currency_id"], "line_no",
                        run_folder(spark, "statement-entries"), monthly_balances(spark, tables_dir))
    entry_type = F.element_at(F.array(*map(F.lit, ENTRY_TYPES)), F.col("kind") + 1)
    statements = lines.select("account_id", "month", "line_no", "date", entry_type.alias("entry_type"), "entry_id", "amount",
                              "currency_id", "opening_balance", "closing_balance")
    folder = publish(spark, {"account_statements": (statements, ("account_id", "month", "line_no"))}, DATABASE,
                     f"{warehouse_root(spark, DATABASE, root)}/account_statements")
    return spark.read.parquet(f"{folder}/account_statements")
