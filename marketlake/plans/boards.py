"""Trading boards over time: versions with validity dates, daily changes,
and the board attributes valid on a quote's trading day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.documents import BOARDS
from marketlake.plans.feeds import board_rows, feed_documents, typed_board_rows
from marketlake.plans.market import NUMERIC_QUOTE_COLUMNS, current_quotes_all, numeric_quotes


def valid_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every valid daily board snapshot, with ``snap``: the
    snapshot's position among valid snapshot days (1, 2, ...). The day
    numbering runs over distinct days, a set bounded by the calendar."""
    parsed = board_rows(feed_documents(spark, tables_dir, BOARDS)).checkpoint(eager=True)
    rows = typed_board_rows(parsed)
    days = rows.select("load_date").distinct()
    numbered = days.select("load_date", F.row_number().over(Window.orderBy("load_date")).alias("snap"))
    return rows.join(F.broadcast(numbered), "load_date")


def _same(cols: list[str], left: str, right: str):
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols],
                  F.lit(True))


def board_versions(snaps: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots in which a board keeps all its
    values (null equals null). ``valid_to`` is the day of the next valid
    snapshot without that version, NULL while it is still current."""
    value_cols = [c for c in snaps.columns if c not in ("load_date", "snap", "boardid")]
    w = Window.partitionBy("boardid").orderBy("snap")
    prev = snaps.select("*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in ["snap", *value_cols]])
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in value_cols], F.lit(True))
    starts = (F.col("_p_snap").isNull() | (F.col("_p_snap") != F.col("snap") - 1) | ~same)
    runs = prev.withColumn("_run", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy("boardid", "_run").agg(
        F.min("load_date").alias("valid_from"), F.max("snap").alias("_last"),
        *[F.first(c, ignorenulls=False).alias(c) for c in value_cols])
    days = snaps.select(F.col("snap").alias("_next"), F.col("load_date").alias("valid_to")).distinct()
    return (versions.join(F.broadcast(days), F.col("_last") + 1 == F.col("_next"), "left")
            .select("boardid", "valid_from", "valid_to", *value_cols))


def board_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return board_versions(valid_snapshots(spark, tables_dir))


def board_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = valid_snapshots(spark, tables_dir)
    value_cols = [c for c in snaps.columns if c not in ("load_date", "snap", "boardid")]
    last = snaps.agg(F.max("snap")).first()[0] or 0
    cur = snaps.where(F.col("snap") > 1).withColumn("_in", F.lit(True)).alias("c")
    prev = (snaps.where(F.col("snap") < last).withColumn("snap", F.col("snap") + 1)
            .drop("load_date").withColumn("_in", F.lit(True)).alias("p"))
    joined = cur.join(prev, ["boardid", "snap"], "full_outer")
    change = (F.when(F.col("c._in").isNull(), "removed")
               .when(F.col("p._in").isNull(), "added")
               .when(~_same(value_cols, "c", "p"), "changed"))
    days = snaps.select("snap", F.col("load_date").alias("load_date")).distinct()
    return (joined.select("boardid", "snap", change.alias("change"))
            .where(F.col("change").isNotNull())
            .join(F.broadcast(days), "snap")
            .select("load_date", "boardid", "change"))


def enrich_with_versions(quotes: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach to each quote the version of its board valid on its day.

    Versions are laid out by day, so one equality join on board and day does
    it: a table bounded by boards and calendar, which Spark broadcasts by its
    size or else joins with skewed keys split. After the last change on record
    nothing differs from that day, so later quotes look there.
    """
    last = versions.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    valid = F.sequence("valid_from", F.coalesce(F.date_sub("valid_to", 1), F.lit(last)))
    by_day = versions.select(F.col("boardid").alias("_board"), F.explode(valid).alias("_day"),
                             "title", "board_group_id", "market_id")
    day = F.least("tradedate", F.lit(last)) if last else F.col("tradedate")
    return (quotes.join(by_day, (quotes["boardid"] == by_day["_board"]) & (day == by_day["_day"]), "left")
            .select("boardid", "secid", "tradedate", "value", "title", "board_group_id", "market_id"))


def quote_board_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quotes with the board version valid on their day. The
    versions are materialised once in the checkpoint folder, so counting
    them and joining them does not rebuild them from the documents."""
    quotes = numeric_quotes(current_quotes_all(spark, tables_dir, NUMERIC_QUOTE_COLUMNS))
    versions = board_snapshot_history(spark, tables_dir).checkpoint(eager=True)
    return enrich_with_versions(quotes, versions)


def board_listing_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board: first and last valid snapshot listing it, how many valid
    snapshots list it, its number of versions, and how often its title
    changed between consecutive versions."""
    snaps = valid_snapshots(spark, tables_dir)
    versions = board_versions(snaps)
    w = Window.partitionBy("boardid").orderBy("valid_from")
    titled = versions.select("boardid", "title",
                             (~F.col("title").eqNullSafe(F.lag("title").over(w))
                              & F.lag("valid_from").over(w).isNotNull()).cast("int").alias("_changed"))
    per_version = titled.groupBy("boardid").agg(F.count(F.lit(1)).alias("n_versions"),
                                                 F.sum("_changed").cast("bigint").alias("n_title_changes"))
    listed = snaps.groupBy("boardid").agg(F.min("load_date").alias("first_listed"),
                                          F.max("load_date").alias("last_listed"),
                                          F.count(F.lit(1)).alias("n_snapshots"))
    return listed.join(per_version, "boardid").select(
        "boardid", "first_listed", "last_listed", "n_snapshots", "n_versions", "n_title_changes")
