"""A copy of the warehouse without personal data, for analysts."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.keyed_hash import hmac_sha256
from marketlake.plans.warehouse import TABLES, loaded_tables, warehouse_root
from marketlake.sinks.versions import publish

MASKED_IDS = ("customer_id", "account_id")
LEFT_OUT = ("full_name", "account_number")


def masked(table: DataFrame, key: bytes) -> DataFrame:
    """``table`` with keyed hashes for customer and account ids, only the year of births, and no names or numbers.

    Customers and accounts are hashed apart: the same number in both does not give the same masked id.
    """
    table = table.drop(*LEFT_OUT)
    for name in set(MASKED_IDS) & set(table.columns):
        table = table.withColumn(name, hmac_sha256(F.concat(F.lit(f"{name}:"), F.col(name).cast("string")), key))
    return table.withColumn("birth_date", F.trunc("birth_date", "year")) if "birth_date" in table.columns else table


def masked_warehouse(spark: SparkSession, tables_dir: str, key: str | None = None, database: str = "bank_masked",
                     root: str | None = None) -> DataFrame:
    """Publish all fifteen warehouse tables masked, in a ``database`` of their own; returns a summary per customer of the copy.

    The same secret ``key`` gives the same masked ids again, so later copies join
    with earlier ones. Without one the copy gets a random key that nobody keeps.
    The key is not stored with the copy; Spark's event log may show it in plans.
    """
    secret = (key or secrets.token_hex(32)).encode()
    tables = {name: (masked(df, secret), TABLES[name].sort_key) for name, df in loaded_tables(spark, tables_dir).items()}
    folder = publish(spark, tables, database, f"{warehouse_root(spark, database, root)}/all")
    copy = {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}") for name, (df, _) in tables.items()}
    count = lambda table, by, name: copy[table].groupBy(by).agg(F.count(F.lit(1)).alias(name))
    accounts = (copy["dim_account"].join(count("fact_payments", "account_id", "n_payments"), "account_id", "left")
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("n_payments").alias("n_payments")))
    customers = (copy["dim_customer"].join(accounts, "customer_id", "left")
                 .join(count("fact_transactions", "customer_id", "n_transactions"), "customer_id", "left"))
    return customers.select(F.col("customer_id").alias("masked_id"), F.year("birth_date").alias("birth_year"), "customer_group",
                            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_accounts", "n_transactions", "n_payments")])
