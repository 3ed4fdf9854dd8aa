"""File streams of landed feed documents.

Fetch batches land as Parquet files of ``file_name, fetched_at, size_bytes,
body`` in an append-only arrivals folder. Each stream below reads that
folder, keeps its progress in a checkpoint (so a stopped stream resumes
with the first unprocessed file), and can retire processed files to an
archive folder. Per-batch work happens in ``foreachBatch`` against stores
whose writes are repeatable, so a batch replayed after a failure leaves the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.functions.dates import file_load_date
from marketlake.operators.documents import AGGREGATES, BOARDS, FEEDS, FeedSpec, classify, latest_copies
from marketlake.plans.feeds import LINEAGE, board_rows, latest_snapshot
from marketlake.plans.market import current_aggregates, turnover
from marketlake.schemas import flat_schema
from marketlake.sinks.files import (distinct_values, overwrite_partitions, read_stored,
                                    stored_partitions)
from marketlake.sources.files import as_documents, empty_documents
from marketlake.streaming.documents import DocumentStore

ARRIVAL_SCHEMA = flat_schema(
    "file_name string, fetched_at timestamp, size_bytes bigint, body string")


def read_arrivals(spark: SparkSession, arrivals: str, archive: str | None = None,
                  max_files: int | None = None, raw_json: bool = False) -> DataFrame:
    """Stream of landed documents: Parquet files of document rows, or with
    ``raw_json`` the fetched JSON files themselves, one document per file.
    With ``archive``, files of committed batches are moved there, retiring
    them from the arrivals folder."""
    reader = spark.readStream
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if raw_json:
        return as_documents(reader.text(arrivals, wholetext=True))
    return reader.schema(ARRIVAL_SCHEMA).parquet(arrivals)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_feed_stream(spark: SparkSession, feed: FeedSpec | str, arrivals: str, root: str,
                      checkpoint: str, archive: str | None = None, available_now: bool = True,
                      max_files: int | None = None, raw_json: bool = False) -> StreamingQuery:
    """Keep the feed table under ``root`` equal to the batch load of every
    document that has arrived (history or aggregates).

    A file stream passes over files without bytes. With ``raw_json`` they are
    read from the folder's listing, at the start and with every batch; merging
    one again changes nothing."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    store = DocumentStore(spark, feed, root)

    def apply(batch: DataFrame, _epoch: int) -> None:
        store.apply(batch.unionByName(empty_documents(batch.sparkSession, arrivals)) if raw_json else batch)

    if raw_json:
        store.apply(empty_documents(spark, arrivals))
    return _run(read_arrivals(spark, arrivals, archive, max_files, raw_json), apply, checkpoint, available_now)


# ------------------------------------------------------------------ boards

BOARD_DOC_SCHEMA = flat_schema(
    "file_name string, fetched_at timestamp, size_bytes bigint, body string, status string, "
    "load_date date")
SNAPSHOT_META_SCHEMA = flat_schema("file_name string, fetched_at timestamp, load_date date")


class BoardSnapshotStore:
    """The current boards snapshot, kept from a stream of board documents.

    Board documents are few and small (one snapshot a day), so the latest
    copy of every board file is kept with its status. After each batch the
    newest valid document is chosen; the snapshot is rewritten only when
    that choice changed, so an older, empty or faulty document never
    replaces it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.docs_path = f"{self.root}/documents"
        self.snapshot_path = f"{self.root}/snapshot"
        self.meta_path = f"{self.root}/snapshot_meta"

    def apply(self, landed: DataFrame) -> None:
        spark = self.spark
        classified = classify(landed.select("file_name", "fetched_at", "size_bytes", "body"), BOARDS,
                              keep_body=True)
        incoming = classified.select(*BOARD_DOC_SCHEMA.names)
        days = distinct_values(incoming, "load_date")
        if not days:
            return
        stored = stored_partitions(spark, self.docs_path, BOARD_DOC_SCHEMA, "load_date", days)
        merged = latest_copies(stored.unionByName(incoming)).select(*BOARD_DOC_SCHEMA.names)
        overwrite_partitions(merged.checkpoint(eager=True), self.docs_path, "load_date")

        docs = read_stored(spark, self.docs_path, BOARD_DOC_SCHEMA)
        newest = (docs.where(F.col("status") == "ok").orderBy(F.desc("load_date"), F.desc("fetched_at"))
                  .select("file_name", "fetched_at", "load_date").limit(1).collect())
        if not newest:
            return
        current = read_stored(spark, self.meta_path, SNAPSHOT_META_SCHEMA).collect()
        pick = newest[0]
        if current and (current[0]["file_name"], current[0]["fetched_at"]) == (pick["file_name"], pick["fetched_at"]):
            return
        chosen = docs.where((F.col("file_name") == pick["file_name"])
                            & (F.col("fetched_at") == pick["fetched_at"]))
        snapshot = latest_snapshot(board_rows(classify(chosen.drop("status", "load_date"), BOARDS)))
        snapshot.write.mode("overwrite").parquet(self.snapshot_path)
        spark.createDataFrame([tuple(pick)], SNAPSHOT_META_SCHEMA).write.mode("overwrite").parquet(self.meta_path)

    def snapshot(self) -> DataFrame:
        return self.spark.read.parquet(self.snapshot_path)


def start_board_stream(spark: SparkSession, arrivals: str, root: str, checkpoint: str,
                       archive: str | None = None, available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    store = BoardSnapshotStore(spark, root)
    return _run(read_arrivals(spark, arrivals, archive, max_files),
                lambda batch, _epoch: store.apply(batch), checkpoint, available_now)


# ---------------------------------------------------------------- turnover

TURNOVER_SCHEMA = flat_schema(
    "market_name string, total_value double, total_volume bigint, total_trades bigint, "
    "n_securities bigint, tradedate date")


class TurnoverStore:
    """Per-market daily turnover kept current while aggregate documents
    arrive. The loaded rows are kept by a :class:`DocumentStore`; after each
    batch, every trading day whose rows may have changed (late days and
    corrections included) is recomputed from the current rows of that day
    and its partition replaced, so no day is ever closed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.rows = DocumentStore(spark, AGGREGATES, f"{self.root}/aggregates")
        self.turnover_path = f"{self.root}/turnover"

    def _tradedates(self, days: list) -> set:
        if not days:
            return set()
        return set(distinct_values(self.rows.rows_with_lineage().where(F.col("load_date").isin(days)), "tradedate"))

    def apply(self, landed: DataFrame) -> None:
        days = distinct_values(landed.select(file_load_date("file_name").alias("d")), "d")
        days = [d for d in days if d is not None]
        before = self._tradedates(days)
        self.rows.apply(landed)
        touched = sorted(d for d in before | self._tradedates(days) if d is not None)
        if not touched:
            return
        rows = self.rows.rows_with_lineage().where(F.col("tradedate").isin(touched))
        totals = turnover(current_aggregates(rows)).select(*TURNOVER_SCHEMA.names).checkpoint(eager=True)
        previous = distinct_values(
            stored_partitions(self.spark, self.turnover_path, TURNOVER_SCHEMA, "tradedate", touched),
            "tradedate")
        overwrite_partitions(totals, self.turnover_path, "tradedate", previous=previous)

    def turnover(self) -> DataFrame:
        return self.spark.read.parquet(self.turnover_path).select(
            "tradedate", "market_name", "total_value", "total_volume", "total_trades", "n_securities")


def start_turnover_stream(spark: SparkSession, arrivals: str, root: str, checkpoint: str,
                          archive: str | None = None, available_now: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    store = TurnoverStore(spark, root)
    return _run(read_arrivals(spark, arrivals, archive, max_files),
                lambda batch, _epoch: store.apply(batch), checkpoint, available_now)


__all__ = ["ARRIVAL_SCHEMA", "BoardSnapshotStore", "DocumentStore", "LINEAGE", "TurnoverStore",
           "read_arrivals", "start_board_stream", "start_feed_stream", "start_turnover_stream"]
