"""Per-day accounting of the feeds: what loaded, what is pending, what to
fetch next, and which landed files are faulty or repeated.

Day rows come from a calendar spine (feeds x days), which is bounded by the
calendar and not by the data; document facts are aggregated per feed and
day before they meet the spine, so a day with many pages costs one row.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import file_load_date
from marketlake.operators.documents import (FAULT_STATUSES, FEEDS, FeedSpec, classify,
                                            latest_copies)
from marketlake.session import read_table, run_folder
from marketlake.sinks.files import staged, write_partitioned

DEFAULT_END = date(2024, 12, 31)

# Where each feed is requested from unless the caller says otherwise.
DEFAULT_BASE_URLS = {
    "history": "https://feeds.example.com/history.json",
    "aggregates": "https://feeds.example.com/aggregates.json",
    "boards": "https://feeds.example.com/boards.json",
}


def classified_documents(spark: SparkSession, tables_dir: str,
                         feeds: list[FeedSpec] | None = None, keep_body: bool = False) -> DataFrame:
    """Latest copy of every landed file of every feed with its status."""
    parts = []
    for feed in feeds or list(FEEDS.values()):
        docs = classify(read_table(spark, tables_dir, feed.table), feed, keep_body=keep_body)
        cols = ["file_name", "load_date", "fetched_at", "size_bytes", "status", "n_rows"]
        parts.append(docs.select(F.lit(feed.name).alias("feed"), *cols,
                                 *(["body"] if keep_body else [])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_spine(spark: SparkSession, starts: dict[str, date] | None = None,
               end: date = DEFAULT_END, ends: dict[str, date] | None = None,
               feeds: list[str] | None = None) -> DataFrame:
    """One row per feed and calendar day from the feed's start through its
    end, weekends included. A start after the end gives no rows."""
    starts = {**{n: f.start for n, f in FEEDS.items()}, **(starts or {})}
    if feeds is not None:
        starts = {n: starts[n] for n in feeds}
    ends = {n: (ends or {}).get(n, end) for n in starts}
    ranges = spark.createDataFrame([(n, starts[n], ends[n]) for n in starts],
                                   "feed string, start date, end date")
    return (ranges.where(F.col("start") <= F.col("end"))
            .select("feed", F.explode(F.sequence("start", "end")).alias("load_date")))


def day_status(per_day: DataFrame) -> DataFrame:
    """Fold document statuses of each feed and day into one day status: the
    first fault present (corrupt, no_block, bad_shape, missing), else ok if
    any document is ok, else empty."""
    has = {s: F.max((F.col("status") == s).cast("int")) == 1 for s in (*FAULT_STATUSES, "ok")}
    status = F.when(has["corrupt"], "corrupt")
    for s in FAULT_STATUSES[1:]:
        status = status.when(has[s], s)
    status = status.when(has["ok"], "ok").otherwise("empty")
    return per_day.groupBy("feed", "load_date").agg(
        status.alias("status"),
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("n_rows").cast("bigint").alias("n_rows"))


def audit_message(feed="feed", status="status", load_date="load_date"):
    return F.when(~F.col(status).isin("ok", "empty"),
                  F.format_string("%s feed: %s on %s", F.col(feed), F.col(status),
                                  F.date_format(F.col(load_date), "yyyy-MM-dd")))


def audit_from_documents(spine: DataFrame, documents: DataFrame) -> DataFrame:
    """Audit rows: the spine left-joined to per-day document facts."""
    days = day_status(documents.where(F.col("load_date").isNotNull()))
    joined = spine.join(days, ["feed", "load_date"], "left")
    return joined.select(
        "feed", "load_date",
        F.coalesce("status", F.lit("missing")).alias("status"),
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    ).withColumn("message", audit_message())


def feed_load_audit(spark: SparkSession, tables_dir: str, starts: dict[str, date] | None = None,
                    end: date = DEFAULT_END) -> DataFrame:
    """One row per feed and calendar day: status, documents, rows, message."""
    return audit_from_documents(date_spine(spark, starts, end),
                                classified_documents(spark, tables_dir))


def pending_from_audit(audit: DataFrame) -> DataFrame:
    """Days whose status is neither ok nor empty; all but each feed's
    earliest pending day are blocked behind it."""
    pending = audit.where(~F.col("status").isin("ok", "empty"))
    first = pending.groupBy("feed").agg(F.min("load_date").alias("_first"))
    return (pending.join(F.broadcast(first), "feed")
            .select("feed", "load_date", "status",
                    (F.col("load_date") > F.col("_first")).alias("blocked")))


def feed_pending_dates(spark: SparkSession, tables_dir: str, starts: dict[str, date] | None = None,
                       end: date = DEFAULT_END) -> DataFrame:
    return pending_from_audit(feed_load_audit(spark, tables_dir, starts, end))


def feed_missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that did not land on days when others of their feed did.

    A page is expected on the days between two on which it landed. Such gaps are
    found from file names alone; only documents of days with a gap are parsed,
    for the day's status. Days without rows to load (``empty``) are left out.
    """
    feeds = [f for f in FEEDS.values() if f.paged]
    name = r"^(.*_)\d{8}(_\d+)(\..*)$"
    landed = reduce(DataFrame.unionByName, (read_table(spark, tables_dir, f.table).select(
        F.lit(f.name).alias("feed"), file_load_date("file_name").alias("load_date"),
        *[F.regexp_extract("file_name", name, i + 1).alias(c) for i, c in enumerate(("prefix", "page", "suffix"))])
        for f in feeds)).where("load_date IS NOT NULL AND page != ''").distinct()
    landed = staged(landed, run_folder(spark, "landed-pages"))
    days = landed.groupBy("feed", "load_date").agg(F.count_distinct("page").alias("n_present"))
    following = F.lead("load_date").over(Window.partitionBy("feed", "prefix", "page", "suffix").orderBy("load_date"))
    gaps = (landed.withColumn("next", following).where(F.datediff("next", "load_date") > 1)
            .withColumn("load_date", F.explode(F.sequence(F.date_add("load_date", 1), F.date_sub("next", 1))))
            .join(days, ["feed", "load_date"]))
    dates = [r[0] for r in gaps.select("load_date").distinct().collect()]  # bounded by the calendar
    status = reduce(DataFrame.unionByName, (day_status(classify(
        read_table(spark, tables_dir, f.table).where(file_load_date("file_name").isin(dates)), f)
        .withColumn("feed", F.lit(f.name))) for f in feeds)).select("feed", "load_date", "status")
    return gaps.join(status, ["feed", "load_date"]).where("status != 'empty'").select(
        "feed", "load_date", F.concat("prefix", F.date_format("load_date", "yyyyMMdd"), "page", "suffix").alias("file_name"),
        "n_present", "status")


def landing_file_name(feed="feed", load_date="load_date"):
    """``<feed>_<yyyyMMdd>[_000000].json``: paged feeds name their first page."""
    paged = F.col(feed).isin(*[n for n, f in FEEDS.items() if f.paged])
    return F.concat(F.col(feed), F.lit("_"), F.date_format(F.col(load_date), "yyyyMMdd"),
                    F.when(paged, F.lit("_000000")).otherwise(F.lit("")), F.lit(".json"))


def requests_for(pending: DataFrame, base_urls: dict[str, str] | None = None) -> DataFrame:
    """A fetch request per pending day: dated URL and landing file name."""
    spark = pending.sparkSession
    urls = {**DEFAULT_BASE_URLS, **(base_urls or {})}
    bases = spark.createDataFrame(list(urls.items()), "feed string, base_url string")
    return (pending.join(F.broadcast(bases), "feed", "left")
            .select("feed", "load_date",
                    F.concat(F.col("base_url"), F.lit("?date="),
                             F.date_format("load_date", "yyyy-MM-dd")).alias("url"),
                    landing_file_name().alias("file_name"),
                    "blocked"))


def feed_request_list(spark: SparkSession, tables_dir: str, base_urls: dict[str, str] | None = None,
                      starts: dict[str, date] | None = None, end: date = DEFAULT_END) -> DataFrame:
    return requests_for(feed_pending_dates(spark, tables_dir, starts, end), base_urls)


def faulty_documents(documents: DataFrame) -> DataFrame:
    return (documents.where(F.col("status").isin(*FAULT_STATUSES))
            .select("feed", "file_name", "load_date", "fetched_at", "size_bytes", "status",
                    *(["body"] if "body" in documents.columns else [])))


def feed_faulty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files (latest copy) that cannot be loaded, with the reason."""
    return faulty_documents(classified_documents(spark, tables_dir))


def write_quarantine(faulty: DataFrame, path: str) -> None:
    """Faulty bodies, stored by feed and day; rerunning a day replaces it."""
    write_partitioned(faulty, path, ["feed", "load_date"])


def repeated_files(pages: DataFrame, feed: str) -> DataFrame:
    """Files that landed more than once. Bodies are compared by hash, so
    only fixed-size digests cross the shuffle."""
    return (pages.select("file_name", "fetched_at", F.sha2("body", 256).alias("_h"))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.countDistinct("_h").alias("n_versions"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("n_copies") > 1)
            .select(F.lit(feed).alias("feed"), "file_name", "n_copies", "n_versions",
                    "first_fetched_at", "last_fetched_at",
                    (F.col("n_versions") > 1).alias("changed")))


def repeated_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [repeated_files(read_table(spark, tables_dir, f.table), n) for n, f in FEEDS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- landing

LANDED_COLUMNS = ["feed", "load_date", "file_name", "fetched_at", "size_bytes", "body"]


def as_landed(pages: DataFrame, feed: str) -> DataFrame:
    return pages.select(F.lit(feed).alias("feed"), file_load_date("file_name").alias("load_date"),
                        "file_name", "fetched_at", "size_bytes", "body")


def land_documents(batch: DataFrame, path: str) -> DataFrame:
    """Stage fetched documents under ``path`` by feed and load day.

    Only the (feed, day) partitions the batch touches are rewritten: their
    stored files are merged with the batch, each file name keeping its
    latest copy, so a refetch replaces its own file and leaves the day's
    other files alone. The merge is checkpointed before the overwrite,
    because it reads the partitions it replaces.
    """
    spark = batch.sparkSession
    batch = batch.select(*LANDED_COLUMNS)
    try:
        stored = spark.read.parquet(path).select(*LANDED_COLUMNS)
        touched = batch.select("feed", "load_date").distinct()
        stored = stored.join(touched, (stored["feed"] == touched["feed"])
                             & stored["load_date"].eqNullSafe(touched["load_date"]), "left_semi")
        candidates = stored.unionByName(batch)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        candidates = batch
    merged = latest_copies(candidates.withColumn("_key", F.concat_ws("/", "feed", "file_name"))
                           .withColumnRenamed("file_name", "_file").withColumnRenamed("_key", "file_name"))
    merged = (merged.drop("file_name").withColumnRenamed("_file", "file_name")
              .select(*LANDED_COLUMNS).checkpoint(eager=True))
    write_partitioned(merged, path, ["feed", "load_date"])
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def land_feed_documents(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the three document tables, read as fetch results, in a fresh
    staging folder and return what downstream loads will read."""
    path = run_folder(spark, "landing", root)
    parts = [as_landed(read_table(spark, tables_dir, feed.table), name) for name, feed in FEEDS.items()]
    return land_documents(parts[0].unionByName(parts[1]).unionByName(parts[2]), path)


# -------------------------------------------------------------- latency

def landing_latency(pages: DataFrame, feed: str) -> DataFrame:
    """Per load day: files landed (distinct names), every landing counted,
    and hours from the day's midnight to its first and last landing."""
    day_start = F.to_timestamp(file_load_date("file_name"))
    hours = (F.unix_micros("fetched_at") - F.unix_micros(day_start)) / F.lit(3_600_000_000)
    return (pages.select(file_load_date("file_name").alias("load_date"), "file_name", "fetched_at",
                         hours.alias("_h"))
            .where(F.col("load_date").isNotNull())
            .groupBy("load_date")
            .agg(F.countDistinct("file_name").alias("n_files"),
                 F.count(F.lit(1)).alias("n_landings"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.min("_h").alias("hours_to_first"),
                 F.max("_h").alias("hours_to_last"))
            .select(F.lit(feed).alias("feed"), "*"))


def feed_landing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after each feed day its documents landed: a day whose
    first landing drifts later is a day the provider published late."""
    parts = [landing_latency(read_table(spark, tables_dir, f.table), n) for n, f in FEEDS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
