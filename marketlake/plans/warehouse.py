"""The retail-banking warehouse: eleven dimensions and four facts.

Each table has a declared schema (``TABLES``) and a candidate query over the
source extracts: the current version per key where sources carry versions,
exact resends removed. Candidates are conformed to the declaration; refused
rows go to the quarantine with the columns that failed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.conform import ColumnSpec as C
from marketlake.operators.conform import TableSpec, accepted, rejected, with_failures
from marketlake.operators.key_sets import BROADCAST_WORDS, count_missing, key_bits, key_sets
from marketlake.operators.latest import latest_by_column, latest_rows
from marketlake.session import read_table, run_folder, storage_root
from marketlake.sinks.files import staged
from marketlake.sinks.versions import kept_versions, publish

# Declared warehouse tables: column names, declared types, nullability and
# the storage sort key, as the warehouse DDL states them.
TABLES: dict[str, TableSpec] = {t.name: t for t in [
    TableSpec("dim_date", (
        C("date_id", "UInt32"), C("full_date", "Date"), C("year", "UInt16"),
        C("quarter", "UInt8"), C("month", "UInt8"), C("day", "UInt8"),
        C("day_of_week", "UInt8"), C("is_weekend", "UInt8")), ("date_id",)),
    TableSpec("dim_customer", (
        C("customer_id", "UInt32"), C("full_name", "String"), C("birth_date", "Date"),
        C("gender", "String"), C("registration_dt", "Date"), C("customer_group", "String")),
        ("customer_id",)),
    TableSpec("dim_account", (
        C("account_id", "UInt32"), C("customer_id", "UInt32"), C("account_number", "String"),
        C("account_type", "String"), C("open_date", "Date"), C("close_date", "Date", True),
        C("status", "String")), ("account_id",)),
    TableSpec("dim_branch", (
        C("branch_id", "UInt32"), C("branch_name", "String"), C("region_id", "UInt32"),
        C("address", "String")), ("branch_id",)),
    TableSpec("dim_currency", (
        C("currency_id", "UInt32"), C("currency_code", "String"), C("currency_name", "String")),
        ("currency_id",)),
    TableSpec("dim_transaction_type", (
        C("transaction_type_id", "UInt32"), C("name", "String"), C("description", "String")),
        ("transaction_type_id",)),
    TableSpec("dim_product", (
        C("product_id", "UInt32"), C("product_name", "String"), C("product_type", "String"),
        C("interest_rate", "Float32")), ("product_id",)),
    TableSpec("dim_employee", (
        C("employee_id", "UInt32"), C("full_name", "String"), C("position", "String"),
        C("branch_id", "UInt32")), ("employee_id",)),
    TableSpec("dim_region", (C("region_id", "UInt32"), C("region_name", "String")), ("region_id",)),
    TableSpec("dim_channel", (C("channel_id", "UInt32"), C("channel_name", "String")), ("channel_id",)),
    TableSpec("dim_merchant", (
        C("merchant_id", "UInt32"), C("merchant_name", "String"), C("merchant_category", "String")),
        ("merchant_id",)),
    TableSpec("fact_transactions", (
        C("transaction_id", "UInt64"), C("date_id", "UInt32"), C("account_id", "UInt32"),
        C("customer_id", "UInt32"), C("transaction_type_id", "UInt32"), C("amount", "Float64"),
        C("currency_id", "UInt32"), C("channel_id", "UInt32"), C("branch_id", "UInt32"),
        C("employee_id", "UInt32"), C("merchant_id", "UInt32", True)), ("transaction_id",)),
    TableSpec("fact_balances", (
        C("balance_id", "UInt64"), C("date_id", "UInt32"), C("account_id", "UInt32"),
        C("balance_amount", "Float64"), C("currency_id", "UInt32")), ("account_id", "date_id")),
    TableSpec("fact_payments", (
        C("payment_id", "UInt64"), C("date_id", "UInt32"), C("account_id", "UInt32"),
        C("merchant_id", "UInt32"), C("amount", "Float64"), C("currency_id", "UInt32"),
        C("channel_id", "UInt32")), ("payment_id",)),
    TableSpec("fact_fees", (
        C("fee_id", "UInt64"), C("transaction_id", "UInt64"), C("date_id", "UInt32"),
        C("account_id", "UInt32"), C("fee_amount", "Float64"), C("fee_type", "String")),
        ("fee_id",)),
]}

# Calendar covered by the date dimension unless the caller says otherwise:
# the banking year and the following year, which late bookings reach.
DIM_DATE_START = date(2024, 1, 1)
DIM_DATE_END = date(2025, 12, 31)

DATABASE = "bank_warehouse"
# First days after each month of the banking year: when its books are published.
VERSION_DAYS = (*(date(2024, m, 1) for m in range(2, 13)), date(2025, 1, 1))


def warehouse_root(spark: SparkSession, database: str, root: str | None = None) -> str:
    """Where a warehouse database keeps its tables, the same on every run."""
    return f"{storage_root(spark, root)}/marketlake/{database}"


def build_dim_date(spark: SparkSession, start: date = DIM_DATE_START,
                   end: date = DIM_DATE_END) -> DataFrame:
    """One row per calendar day: ``date_id`` is ``yyyyMMdd``, Monday is day
    1 of the week, and days 6 and 7 are the weekend."""
    days = spark.createDataFrame([(start, end)], "s date, e date").select(
        F.explode(F.sequence("s", "e")).alias("d"))
    dow = F.weekday("d") + 1
    return days.select(
        F.date_format("d", "yyyyMMdd").cast("bigint").alias("date_id"),
        F.col("d").alias("full_date"),
        F.year("d").cast("int").alias("year"),
        F.quarter("d").cast("smallint").alias("quarter"),
        F.month("d").cast("smallint").alias("month"),
        F.dayofmonth("d").cast("smallint").alias("day"),
        dow.cast("smallint").alias("day_of_week"),
        F.when(dow >= 6, 1).otherwise(0).cast("smallint").alias("is_weekend"))


# ------------------------------------------------------------- candidates

# When a row of each growing source became known; the others count whole on any day.
KNOWN_AT = {"bank_transactions": "received_at", "bank_customers": "updated_at", "bank_accounts": "updated_at",
            "bank_payments": "paid_at", "bank_balances": "snapshot_at"}


def current_transactions(spark: SparkSession, tables_dir: str,
                         columns: list[str] | None = None) -> DataFrame:
    """Latest-received version per transaction id: a correction replaces
    the original and identical resends count once. Only ``columns`` are
    read and shuffled (default: the fact's own columns)."""
    columns = columns or [c for c in TABLES["fact_transactions"].names if c != "transaction_id"]
    source = read_table(spark, tables_dir, "bank_transactions").select(
        "transaction_id", *columns, "received_at")
    if "fees" in columns:
        return latest_rows(source, ["transaction_id"], ["received_at"])
    return latest_by_column(source, ["transaction_id"], "received_at")


def current_with_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current transactions with all that the fact and the fees need, in one scan."""
    columns = [c for c in TABLES["fact_transactions"].names if c != "transaction_id"]
    return current_transactions(spark, tables_dir, [*columns, "fees"])


def _codes(spark: SparkSession, tables_dir: str, code_set: str) -> DataFrame:
    codes = read_table(spark, tables_dir, "bank_codes")
    return codes.where(F.col("code_set") == F.lit(code_set))


def fees_of(transactions: DataFrame, *keep: str) -> DataFrame:
    """One row per fee of each transaction, with its day and account."""
    return (transactions.select("transaction_id", "date_id", "account_id", *keep, F.explode("fees").alias("fee"))
            .select("fee.fee_id", "transaction_id", "date_id", "account_id", "fee.fee_amount", "fee.fee_type", *keep))


def candidates(spark: SparkSession, tables_dir: str, table: str, current: DataFrame | None = None) -> DataFrame:
    """Rows offered to ``table`` before conforming, in source types.

    ``current`` may hold the current transactions with their fees, where a
    job has them already."""
    def read(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    if table in ("dim_customer", "dim_account"):
        source, key = ("bank_customers", "customer_id") if table == "dim_customer" else ("bank_accounts", "account_id")
        versions = read(source).select(*TABLES[table].names, "updated_at")
        return latest_rows(versions, [key], ["updated_at"])
    if table == "dim_branch":
        return read("bank_branches")
    if table == "dim_employee":
        return read("bank_staff")
    if table == "dim_merchant":
        return read("bank_merchants")
    if table == "dim_currency":
        return _codes(spark, tables_dir, "currency").select(
            F.col("code_id").alias("currency_id"), F.col("code").alias("currency_code"),
            F.col("name").alias("currency_name"))
    if table == "dim_channel":
        return _codes(spark, tables_dir, "channel").select(
            F.col("code_id").alias("channel_id"), F.col("name").alias("channel_name"))
    if table == "dim_region":
        return _codes(spark, tables_dir, "region").select(
            F.col("code_id").alias("region_id"), F.col("name").alias("region_name"))
    if table == "dim_transaction_type":
        return _codes(spark, tables_dir, "txn_type").select(
            F.col("code_id").alias("transaction_type_id"), "name", "description")
    if table == "dim_product":
        return _codes(spark, tables_dir, "product").select(
            F.col("code_id").alias("product_id"), F.col("name").alias("product_name"),
            F.col("code").alias("product_type"), F.col("rate").cast("float").alias("interest_rate"))
    if table == "fact_transactions":
        return current_transactions(spark, tables_dir) if current is None else current
    if table == "fact_fees":
        return fees_of(current_transactions(spark, tables_dir, ["date_id", "account_id", "fees"])
                       if current is None else current)
    if table == "fact_payments":
        return read("bank_payments").dropDuplicates()
    if table == "fact_balances":
        return read("bank_balances")
    if table == "dim_date":
        return build_dim_date(spark)
    raise KeyError(table)


def checked(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return with_failures(candidates(spark, tables_dir, table), TABLES[table])


def load_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Accepted rows of ``table`` with its declared columns and types."""
    return accepted(checked(spark, tables_dir, table), TABLES[table])


def store_table(spark: SparkSession, tables_dir: str, table: str, database: str = DATABASE,
                root: str | None = None) -> DataFrame:
    """Load ``table``, store it sorted, and let the catalog show the new rows; a rerun replaces them."""
    spec = TABLES[table]
    folder = publish(spark, {table: (load_table(spark, tables_dir, table), spec.sort_key)}, database,
                     f"{warehouse_root(spark, database, root)}/{table}")
    return spark.read.schema(spec.ddl()).parquet(f"{folder}/{table}")


def rejected_rows(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return rejected(checked(spark, tables_dir, table), TABLES[table])


def load_dim_customer(spark, tables_dir):
    """Current version of each customer, conformed to the declared schema."""
    return store_table(spark, tables_dir, "dim_customer")


def load_dim_account(spark, tables_dir):
    """Current version of each account; close_date is the only optional column."""
    return store_table(spark, tables_dir, "dim_account")


def load_dim_branch(spark, tables_dir):
    """Branches; one without an address is refused."""
    return store_table(spark, tables_dir, "dim_branch")


def load_dim_employee(spark, tables_dir):
    """Staff; one without a position is refused."""
    return store_table(spark, tables_dir, "dim_employee")


def load_dim_merchant(spark, tables_dir):
    """Merchants; one without a category is refused."""
    return store_table(spark, tables_dir, "dim_merchant")


def load_dim_currency(spark, tables_dir):
    """Currencies from the bank's reference codes."""
    return store_table(spark, tables_dir, "dim_currency")


def load_dim_channel(spark, tables_dir):
    """Channels from the bank's reference codes."""
    return store_table(spark, tables_dir, "dim_channel")


def load_dim_region(spark, tables_dir):
    """Regions from the bank's reference codes."""
    return store_table(spark, tables_dir, "dim_region")


def load_dim_transaction_type(spark, tables_dir):
    """Transaction types from the bank's reference codes."""
    return store_table(spark, tables_dir, "dim_transaction_type")


def load_dim_product(spark, tables_dir):
    """Products from the bank's reference codes; one without a rate is refused."""
    return store_table(spark, tables_dir, "dim_product")


def load_fact_transactions(spark, tables_dir):
    """Current version of each transaction; only merchant_id may be null."""
    return store_table(spark, tables_dir, "fact_transactions")


def load_fact_fees(spark, tables_dir):
    """Fees unnested from each current transaction, with its day and account.
    A fee loads even when its transaction is refused."""
    return store_table(spark, tables_dir, "fact_fees")


def load_fact_payments(spark, tables_dir):
    """Payments with exact resends removed; a payment without merchant is refused."""
    return store_table(spark, tables_dir, "fact_payments")


def load_fact_balances(spark, tables_dir):
    """Every balance snapshot, negative balances included."""
    return store_table(spark, tables_dir, "fact_balances")


LOADED_TABLES = [t for t in TABLES if t != "dim_date"]


def warehouse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate row a warehouse load refuses, with the failing columns."""
    return reduce(DataFrame.unionByName, (rejected_rows(spark, tables_dir, t) for t in LOADED_TABLES))


# ----------------------------------------------------------------- links

# Implied foreign keys: (from table, column, target table, target key).
LINKS = [
    *[("fact_transactions", c, t, k) for c, t, k in [
        ("date_id", "dim_date", "date_id"), ("account_id", "dim_account", "account_id"),
        ("customer_id", "dim_customer", "customer_id"),
        ("transaction_type_id", "dim_transaction_type", "transaction_type_id"),
        ("currency_id", "dim_currency", "currency_id"), ("channel_id", "dim_channel", "channel_id"),
        ("branch_id", "dim_branch", "branch_id"), ("employee_id", "dim_employee", "employee_id"),
        ("merchant_id", "dim_merchant", "merchant_id")]],
    *[("fact_balances", c, t, k) for c, t, k in [
        ("date_id", "dim_date", "date_id"), ("account_id", "dim_account", "account_id"),
        ("currency_id", "dim_currency", "currency_id")]],
    *[("fact_payments", c, t, k) for c, t, k in [
        ("date_id", "dim_date", "date_id"), ("account_id", "dim_account", "account_id"),
        ("merchant_id", "dim_merchant", "merchant_id"), ("currency_id", "dim_currency", "currency_id"),
        ("channel_id", "dim_channel", "channel_id")]],
    *[("fact_fees", c, t, k) for c, t, k in [
        ("transaction_id", "fact_transactions", "transaction_id"), ("date_id", "dim_date", "date_id"),
        ("account_id", "dim_account", "account_id")]],
    ("dim_account", "customer_id", "dim_customer", "customer_id"),
    ("dim_branch", "region_id", "dim_region", "region_id"),
    ("dim_employee", "branch_id", "dim_branch", "branch_id"),
]


def orphan_links(tables: dict[str, DataFrame], targets: dict[str, DataFrame],
                 most_words: int = BROADCAST_WORDS) -> DataFrame:
    """Reference and orphan counts for every link from ``tables`` to ``targets``.

    The targets' keys are stored as bitmaps and sent to the tasks that read the
    references, so each source table is read once and none of its rows is
    shuffled. Bitmaps of more than ``most_words`` words are joined instead.
    """
    keys = dict.fromkeys((t, k) for _, _, t, k in LINKS)
    number = {target: i for i, target in enumerate(keys)}
    refs = []
    for source in dict.fromkeys(l[0] for l in LINKS):
        df = tables[source]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(i).alias("link"), F.lit(number[t, k]).alias("key_set"), key_bits(df, c).alias("key"))
            for i, (f, c, t, k) in enumerate(LINKS) if f == source]))
        refs.append(df.select(pairs.alias("ref")).select("ref.*"))
    spark = refs[0].sparkSession
    sets = staged(key_sets([(targets[t], k) for t, k in keys]), run_folder(spark, "link-keys"))
    counts = count_missing(reduce(DataFrame.unionByName, refs), sets, "link", most_words)
    links = spark.createDataFrame([(i, *l[:3]) for i, l in enumerate(LINKS)],
                                  "link int, from_table string, from_column string, to_table string")
    return links.join(counts, "link", "left").select(
        "from_table", "from_column", "to_table", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_refs"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_orphans"))


def warehouse_orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of references and of references that find no target row, for
    the 23 implied links between the loaded warehouse tables."""
    fact, fee = TABLES["fact_transactions"], TABLES["fact_fees"]
    checked_facts = staged(with_failures(current_with_fees(spark, tables_dir), fact, keep=("fees",)),
                           run_folder(spark, "checked-transactions"))
    tables = {t: load_table(spark, tables_dir, t) for t in LOADED_TABLES if t not in (fact.name, fee.name)}
    tables[fact.name] = accepted(checked_facts, fact)
    # A fee comes on its transaction's own row, so that link is settled there:
    # it refers to key 1 where the transaction is accepted, else to key 0.
    parent = (F.size("_failed") == 0).cast("int").alias("parent")
    fees = with_failures(fees_of(checked_facts.select("*", parent), "parent"), fee, keep=("parent",))
    tables[fee.name] = accepted(fees, fee, keep=("parent",)).drop("transaction_id").withColumnRenamed(
        "parent", "transaction_id")
    return orphan_links(tables, tables | {
        "dim_date": build_dim_date(spark), fact.name: spark.range(1, 2).withColumnRenamed("id", "transaction_id")})


# --------------------------------------------------------------- catalog

def create_warehouse(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                     root: str) -> tuple[DataFrame, str]:
    """Publish all fifteen tables in ``database``, sorted, with declared types.
    Returns one summary row per table, and the folder of this version."""
    folder = publish(spark, {n: (tables[n], spec.sort_key) for n, spec in TABLES.items()}, database, f"{root}/all")
    summary = [(n, len(spec.columns), spark.table(f"`{database}`.`{n}`").count(), ",".join(spec.sort_key))
               for n, spec in TABLES.items()]
    return spark.createDataFrame(summary, "table_name string, n_columns int, n_rows bigint, sort_key string"), folder


def checked_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The rows offered to each loaded table with the columns that failed, stored once; every source is read once."""
    staging = run_folder(spark, "warehouse-checked")
    current = staged(current_with_fees(spark, tables_dir), f"{staging}/current_transactions")
    return {t: staged(with_failures(candidates(spark, tables_dir, t, current), TABLES[t]), f"{staging}/{t}")
            for t in LOADED_TABLES}


def loaded_tables(spark: SparkSession, tables_dir: str, checks: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Accepted rows of all fifteen tables, from ``checks`` where a job has them already."""
    checks = checks or checked_tables(spark, tables_dir)
    return {"dim_date": build_dim_date(spark)} | {t: accepted(c, TABLES[t]) for t, c in checks.items()}


def create_warehouse_catalog(spark: SparkSession, tables_dir: str, database: str = DATABASE,
                             root: str | None = None) -> DataFrame:
    """Load all fifteen tables, store them sorted and register them in one
    database, with the refused rows quarantined beside them (``_rejects``,
    by table); a rerun replaces every table. Every source is read and checked
    once; the sorted tables and the quarantine both come from the stored result."""
    checks = checked_tables(spark, tables_dir)
    tables = loaded_tables(spark, tables_dir, checks)
    summary, folder = create_warehouse(spark, tables, database, warehouse_root(spark, database, root))
    rejects = reduce(DataFrame.unionByName, (rejected(c, TABLES[t]) for t, c in checks.items()))
    rejects.write.mode("overwrite").partitionBy("table_name").parquet(f"{folder}/_rejects")
    return summary


def cluster_facts(spark: SparkSession, database: str = DATABASE, buckets: int = 200) -> None:
    """Keep copies of the transactions and fees that join without a shuffle.

    ``transactions_clustered`` and ``fees_clustered`` hold the database's
    current facts in the same ``buckets`` by transaction. Size ``buckets`` so
    that one fits a task's memory; the sorted tables stay as they are.
    """
    for source, name in (("fact_transactions", "transactions_clustered"), ("fact_fees", "fees_clustered")):
        (spark.table(f"`{database}`.`{source}`").repartition(buckets, "transaction_id").write.mode("overwrite")
         .bucketBy(buckets, "transaction_id").sortBy("transaction_id").saveAsTable(f"`{database}`.`{name}`"))


SPAN = ("_from", "_until")


def version_rows(spark: SparkSession, tables_dir: str, days: list[date]) -> dict[str, DataFrame]:
    """Accepted rows of all tables for versions as of each of ``days`` (ascending), stored once.

    ``_from`` is the number of the first version that holds a row, ``_until``
    that of the first one after it that no longer does. So the sources are read,
    merged and checked once, however many versions are published.
    """
    staging = run_folder(spark, "warehouse-versions")

    def known(source: str) -> DataFrame:
        at = F.unix_micros(KNOWN_AT[source])
        first = reduce(Column.__add__, [F.when(at < F.unix_date(F.lit(day)) * F.lit(86_400_000_000), 0).otherwise(1)
                                        for day in days])
        return read_table(spark, tables_dir, source).withColumn("_from", first).where(F.col("_from") < len(days)).withColumn(
            "_until", F.lit(len(days)))

    def current(source: str, key: str, columns: list[str]) -> DataFrame:
        order = KNOWN_AT[source]
        # at most one row per key and version reaches the window
        newest = latest_rows(known(source).select(key, *columns, order, "_from"), [key, "_from"], [order])
        later = F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
        return newest.withColumn("_until", F.coalesce(later, F.lit(len(days))))

    facts = TABLES["fact_transactions"].names[1:]
    transactions = staged(current("bank_transactions", "transaction_id", [*facts, "fees"]), f"{staging}/current_transactions")
    offered = {
        "dim_customer": current("bank_customers", "customer_id", TABLES["dim_customer"].names[1:]),
        "dim_account": current("bank_accounts", "account_id", TABLES["dim_account"].names[1:]),
        "fact_transactions": transactions, "fact_fees": fees_of(transactions, *SPAN),
        "fact_payments": known("bank_payments").dropDuplicates(), "fact_balances": known("bank_balances")}
    rows = {}
    for name, spec in TABLES.items():
        whole = name not in offered
        df = candidates(spark, tables_dir, name).withColumns(
            {"_from": F.lit(0), "_until": F.lit(len(days))}) if whole else offered[name]
        kept = accepted(with_failures(df, spec, keep=SPAN), spec, keep=SPAN)
        rows[name] = kept if whole else staged(kept, f"{staging}/{name}")
    return rows


def publish_warehouse_versions(spark: SparkSession, tables_dir: str, keep: int = 3, database: str = "bank_versions",
                               days: tuple[date, ...] = VERSION_DAYS, root: str | None = None) -> DataFrame:
    """Publish the warehouse as it stood before each of ``days``, in order.

    A version holds what the sources knew before its day, so later arrivals and
    corrections leave it alone and a report on it can be repeated. The last
    ``keep`` versions stay readable and ``database`` shows the newest. Returns
    every version's rows per table.
    """
    base = f"{warehouse_root(spark, database, root)}/versions"
    ascending = sorted(set(days))
    rows = version_rows(spark, tables_dir, ascending)
    counts = []
    for day in days:
        number = ascending.index(day)
        tables = {n: (rows[n].where((F.col("_from") <= number) & (F.col("_until") > number)).drop(*SPAN), spec.sort_key)
                  for n, spec in TABLES.items()}
        folder = publish(spark, tables, database, base, version=str(day), keep=keep)
        totals = reduce(DataFrame.unionByName, (
            spark.read.parquet(f"{folder}/{n}").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(n))
            for n in TABLES))
        counts += [(day, r["table_name"], r["n_rows"]) for r in totals.collect()]
    kept = sorted(kept_versions(spark, base).collect(), key=lambda r: r["number"])
    names = {date.fromisoformat(r["version"]) for r in kept}
    return spark.createDataFrame([(*c, c[0] in names, c[0] == days[-1]) for c in counts],
                                 "version date, table_name string, n_rows bigint, is_kept boolean, is_current boolean")
