"""Streams of banking transaction records.

Records arrive as Parquet files ordered by ``received_at``; a transaction
may be resent (identical copy) or corrected (same id, later arrival). What
was already seen of each transaction is a streaming aggregate, so it lives in
Spark's state store, is saved with the checkpoint and never leaves the JVM.
Each batch passes on the transactions it touched. Sinks rewrite only the
partitions a batch touches, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

from marketlake.functions.dates import utc_day
from marketlake.operators.conform import accepted, rejected, with_failures
from marketlake.plans.warehouse import TABLES
from marketlake.sinks.files import (distinct_values, overwrite_partitions, read_stored, stored_partitions,
                                    write_partitioned)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEE_TYPE = ArrayType(_schema(("fee_id", LongType()), ("fee_amount", DoubleType()),
                             ("fee_type", StringType())))
TRANSACTION_SCHEMA = _schema(
    ("transaction_id", LongType()), ("booked_at", TimestampType()), ("received_at", TimestampType()),
    ("date_id", LongType()), ("account_id", LongType()), ("customer_id", LongType()),
    ("transaction_type_id", LongType()), ("amount", DoubleType()), ("currency_id", LongType()),
    ("channel_id", LongType()), ("branch_id", LongType()), ("employee_id", LongType()),
    ("merchant_id", LongType()), ("fees", FEE_TYPE))
FLAT_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields if f.name != "fees"]
FLAT_SCHEMA = StructType([f for f in TRANSACTION_SCHEMA.fields if f.name != "fees"])


def read_transactions(spark: SparkSession, arrivals: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(arrivals)


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Hand each batch's touched transactions to ``sink(batch, batch_id)``."""
    writer = stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# ------------------------------------------------------------------ dedup

def first_arrivals(stream: DataFrame) -> DataFrame:
    """Each transaction's first-received record, emitted once.

    Rows are marked with their batch's time, which a replay repeats. An id
    whose rows all carry one mark is new in the current batch; any other was
    emitted before, so its copies and corrections are dropped."""
    marked = stream.select(*FLAT_COLUMNS, F.current_timestamp().alias("batch_time"))
    payload = [c for c in FLAT_COLUMNS if c != "transaction_id"]
    return (marked.groupBy("transaction_id")
            .agg(F.min_by(F.struct(*payload), F.struct("received_at")).alias("first"),
                 F.min("batch_time").alias("seen_from"), F.max("batch_time").alias("seen_to"))
            .where("seen_from = seen_to").select("transaction_id", "first.*"))


def start_transaction_dedup(spark: SparkSession, arrivals: str, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Write first arrivals to a Parquet folder, one partition per batch, so
    a replayed batch replaces its own rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), output, "batch_id")
    return _start(first_arrivals(read_transactions(spark, arrivals)), write, checkpoint, available_now)


def deduplicated(spark: SparkSession, output: str) -> DataFrame:
    """What :func:`start_transaction_dedup` has written so far."""
    return read_stored(spark, output, FLAT_SCHEMA).select(*FLAT_COLUMNS)


# ---------------------------------------------------------- latest version

def latest_versions(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Latest-received version of each transaction a batch touches, with
    ``days``: the booking days of all its versions so far, where an earlier
    version may be stored."""
    return (stream.groupBy("transaction_id")
            .agg(F.max_by(F.struct(*columns, utc_day("booked_at").alias("day")), F.struct("received_at")).alias("latest"),
                 F.collect_set(F.struct(utc_day("booked_at").alias("day"))).alias("versions"))
            .select("transaction_id", "latest.*", F.col("versions.day").alias("days")))


def _touched_days(latest: DataFrame) -> list:
    return distinct_values(latest.select(F.explode("days").alias("day")), "day")


# --------------------------------------------------------------- totals

CURRENT_SCHEMA = _schema(("transaction_id", LongType()), ("currency_id", LongType()),
                         ("amount", DoubleType()), ("day", DateType()))
TOTALS_SCHEMA = _schema(("currency_id", LongType()), ("n_transactions", LongType()),
                        ("total_amount", DoubleType()), ("day", DateType()))


def on_time(stream: DataFrame, lateness_hours: int = 48) -> DataFrame:
    return stream.where(F.col("received_at") <= F.col("booked_at") + F.expr(f"INTERVAL {lateness_hours} HOURS"))


def too_late(stream: DataFrame, lateness_hours: int = 48) -> DataFrame:
    return stream.where(F.col("received_at") > F.col("booked_at") + F.expr(f"INTERVAL {lateness_hours} HOURS"))


class DailyTotalsStore:
    """Current version of each on-time transaction, by booking day, and the
    day totals derived from it. A batch rewrites the booking days of the
    transactions it touches, and the totals of those days are recomputed
    exactly from their rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.current_path = f"{self.root}/current"
        self.totals_path = f"{self.root}/totals"

    def apply(self, latest: DataFrame) -> None:
        latest = latest.persist()
        try:
            days = _touched_days(latest)
            if not days:
                return
            stored = stored_partitions(self.spark, self.current_path, CURRENT_SCHEMA, "day", days)
            previous = distinct_values(stored, "day")
            merged = (stored.join(latest.select("transaction_id"), "transaction_id", "left_anti")
                      .unionByName(latest.select(*CURRENT_SCHEMA.names))).checkpoint(eager=True)
            overwrite_partitions(merged, self.current_path, "day", previous=previous)
            totals = (merged.groupBy("day", "currency_id")
                      .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_amount"))
                      .select(*TOTALS_SCHEMA.names))
            overwrite_partitions(totals, self.totals_path, "day", previous=previous)
        finally:
            latest.unpersist()

    def totals(self) -> DataFrame:
        return self.spark.read.parquet(self.totals_path).select(
            "day", "currency_id", "n_transactions", "total_amount")


def start_daily_transaction_totals(spark: SparkSession, arrivals: str, root: str, checkpoint: str,
                                   lateness_hours: int = 48,
                                   available_now: bool = True) -> list[StreamingQuery]:
    """Two queries over one arrivals folder: late records (more than
    ``lateness_hours`` after booking) to a side table, and day totals of
    the latest on-time version of every transaction."""
    store = DailyTotalsStore(spark, root)
    source = read_transactions(spark, arrivals)
    late_writer = (too_late(source, lateness_hours).select(*FLAT_COLUMNS).writeStream
                   .format("parquet").option("path", f"{root}/late")
                   .option("checkpointLocation", f"{checkpoint}/late"))
    if available_now:
        late_writer = late_writer.trigger(availableNow=True)
    latest = latest_versions(on_time(source, lateness_hours), ["currency_id", "amount"])
    return [late_writer.start(),
            _start(latest, lambda batch, _: store.apply(batch), f"{checkpoint}/totals", available_now)]


# ------------------------------------------------------------ fact upsert

FACT = TABLES["fact_transactions"]


class TransactionFactStore:
    """The transaction fact kept by merging batches of latest versions.

    Stored rows are partitioned by booking day; a batch rewrites only the days
    on which versions of its transactions were booked. When the latest version
    is refused by the declared schema the id leaves the fact (as the batch load
    would) and the version goes to the quarantine, partitioned by batch so a
    replay overwrites, not doubles."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.fact_path = f"{self.root}/fact_transactions"
        self.quarantine_path = f"{self.root}/quarantine"

    def apply(self, latest: DataFrame, batch_id: int) -> None:
        latest = latest.persist()
        try:
            days = _touched_days(latest)
            if not days:
                return
            checked = with_failures(latest, FACT, keep=("day",))
            stored = stored_partitions(self.spark, self.fact_path, self._schema(), "day", days)
            previous = distinct_values(stored, "day")
            ids = latest.select(F.col("transaction_id").cast("decimal(20,0)").alias("transaction_id"))
            merged = (stored.join(ids, "transaction_id", "left_anti")
                      .unionByName(accepted(checked, FACT, keep=("day",))).checkpoint(eager=True))
            overwrite_partitions(merged, self.fact_path, "day", previous=previous)
            bad = rejected(checked, FACT).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            overwrite_partitions(bad, self.quarantine_path, "batch_id")
        finally:
            latest.unpersist()

    def fact(self) -> DataFrame:
        return read_stored(self.spark, self.fact_path, self._schema()).select(*FACT.names)

    @staticmethod
    def _schema() -> StructType:
        return StructType.fromDDL(FACT.ddl() + ", day date")


def start_fact_upsert(spark: SparkSession, arrivals: str, root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the transaction fact below ``root`` current from arriving files."""
    store = TransactionFactStore(spark, root)
    columns = [c for c in FACT.names if c != "transaction_id"]
    return _start(latest_versions(read_transactions(spark, arrivals), columns), store.apply, checkpoint, available_now)
