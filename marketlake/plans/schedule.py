"""Daily runs and range backfills of the feeds into stored tables.

A day is loaded only when no earlier day of its feed (from the audit's start)
is pending, i.e. has a status other than ok or empty: a faulty day holds back
every later day until it is fixed. What earlier days came to is read from the
stored audit; only days without an audit row are judged by their documents, so
a daily run parses little more than its own day. Loading a day replaces that
day's stored rows and nothing else; its audit row is written after the rows. A
backfill computes in one plan what daily runs in calendar order would leave.

Stored layout under ``root``: ``<feed>/rows`` and ``<feed>/audit``
partitioned by ``load_date``; ``boards/snapshot`` for the boards feed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import file_load_date
from marketlake.operators.documents import DONE_STATUSES, FEEDS, classify, ok_rows
from marketlake.plans.audit import audit_from_documents, date_spine
from marketlake.plans.feeds import latest_snapshot
from marketlake.session import read_table, run_folder
from marketlake.sinks.files import distinct_values, overwrite_partitions, stored_partitions
from marketlake.streaming.documents import AUDIT_SCHEMA, rows_of

FEED_CALENDAR_START = date(2024, 1, 1)


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def _plan(spark: SparkSession, tables_dir: str, feed: str, first: date, last: date, start: date, root: str):
    """Documents of ``[first, last]``, the outcome of each of its days, and the
    last day to load: the first one pending, or ``last``. Days before
    ``start`` hold nothing back."""
    spec = FEEDS[feed]
    before = _days(start, first - timedelta(days=1))
    audited = stored_partitions(spark, f"{root}/{feed}/audit", AUDIT_SCHEMA, "load_date", before)
    known = {r["load_date"]: r["status"] for r in audited.select("load_date", "status").collect()}
    unknown = [d for d in before if d not in known]
    # The file name tells a document's day, so other days' bodies are never read.
    day = file_load_date("file_name")
    needed = day.between(first, last)
    if unknown:
        needed = needed | day.between(unknown[0], unknown[-1])
    docs = classify(read_table(spark, tables_dir, spec.table).where(needed), spec).persist()
    spine = date_spine(spark, {feed: min(start, first)}, last, feeds=[feed])
    audit = audit_from_documents(spine, docs.withColumn("feed", F.lit(feed)))
    judged = {r["load_date"]: r["status"] for r in audit.select("load_date", "status").collect()}
    pending = min((d for d, status in {**judged, **known}.items()
                   if d >= start and status not in DONE_STATUSES), default=None)
    blocked = F.coalesce(F.col("load_date") > F.lit(pending).cast("date"), F.lit(False))
    outcome = audit.where(F.col("load_date").between(first, last)).select(
        "feed", "load_date",
        F.when(blocked, "blocked").otherwise(F.col("status")).alias("status"),
        F.when(blocked, F.lit(0)).otherwise(F.col("n_rows")).cast("bigint").alias("n_rows"),
        F.when(blocked, F.format_string("%s feed: blocked on %s", F.col("feed"),
                                        F.date_format("load_date", "yyyy-MM-dd")))
         .otherwise(F.col("message")).alias("message"),
        F.col("n_docs"))
    return docs, outcome, min(last, pending) if pending is not None else last


def _write(spark: SparkSession, root: str, feed: str, docs: DataFrame, outcome: DataFrame,
           first: date, last_loadable: date) -> None:
    if last_loadable >= first:
        loadable = docs.where(F.col("load_date").between(first, last_loadable))
        if feed == "boards":
            snapshots = ok_rows(loadable)
            if not snapshots.isEmpty():
                latest_snapshot(snapshots).write.mode("overwrite").parquet(f"{root}/boards/snapshot")
        else:
            rows = rows_of(FEEDS[feed], loadable)
            path = f"{root}/{feed}/rows"
            stored = stored_partitions(spark, path, rows.schema, "load_date", _days(first, last_loadable))
            overwrite_partitions(rows, path, "load_date", previous=distinct_values(stored, "load_date"))
    # audit rows only after the rows they describe are stored
    overwrite_partitions(outcome.select("feed", "status", "n_docs", "n_rows", "message", "load_date"),
                         f"{root}/{feed}/audit", "load_date")


def backfill(spark: SparkSession, tables_dir: str, feed: str, first: date, last: date,
             root: str, start: date | None = None) -> DataFrame:
    """Load every day of ``[first, last]`` in one plan; days after the
    earliest pending day stay unloaded and report ``blocked``."""
    docs, outcome, last_loadable = _plan(spark, tables_dir, feed, first, last, start or FEEDS[feed].start, root)
    outcome = outcome.checkpoint(eager=True)
    try:
        _write(spark, root, feed, docs, outcome, first, last_loadable)
    finally:
        docs.unpersist()
    return outcome.select("feed", "load_date", "status", "n_rows")


def run_day(spark: SparkSession, tables_dir: str, feed: str, day: date, root: str,
            start: date | None = None) -> DataFrame:
    """Load one day of a feed unless an earlier day is pending."""
    return backfill(spark, tables_dir, feed, day, day, root, start)


def run_feed_day(spark: SparkSession, tables_dir: str, feeds: tuple[str, ...] = tuple(FEEDS),
                 day: date = date(2024, 1, 10), start: date = FEED_CALENDAR_START,
                 root: str | None = None) -> DataFrame:
    """Daily entry point for all feeds. Pass the feeds' stored ``root``; without one, a first run is
    stored in a fresh folder."""
    return backfill_feed_range(spark, tables_dir, feeds, day, day, start, root)


def backfill_feed_range(spark: SparkSession, tables_dir: str, feeds: tuple[str, ...] = tuple(FEEDS),
                        first: date = FEED_CALENDAR_START, last: date = date(2024, 12, 31),
                        start: date = FEED_CALENDAR_START, root: str | None = None) -> DataFrame:
    """Catch up all feeds over a range of days, stored as by ``run_feed_day``."""
    root = root or run_folder(spark, "feeds")
    outcomes = [backfill(spark, tables_dir, feed, first, last, root, start) for feed in feeds]
    result = outcomes[0]
    for more in outcomes[1:]:
        result = result.unionByName(more)
    return result
