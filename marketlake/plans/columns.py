"""A catalog of the columns that feed documents have carried.

What a document says about a column is small: which kinds of cells it held, how
many were null, and where it stood. That is stored per file and merged when the
catalog is read, so types do not depend on the order or the batches in which
documents came, and new documents extend the catalog without the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import file_load_date
from marketlake.operators.documents import FEEDS, FeedSpec, latest_copies, parse_block
from marketlake.schemas import flat_schema
from marketlake.session import read_table, run_folder
from marketlake.sinks.files import read_stored

STATES = flat_schema("feed string, file_name string, fetched_at timestamp, column_name string, place int, "
                     "n_nulls bigint, kinds string")


def _kind(cell: Column) -> Column:
    """One letter per cell: integer, other number, boolean, text or anything else, or blank for null."""
    name = F.schema_of_variant(cell)
    return (F.when(cell.isNull() | F.is_variant_null(cell), " ").when(name == "BIGINT", "i")
            .when(name.startswith("DECIMAL") | name.isin("DOUBLE", "FLOAT"), "n").when(name == "BOOLEAN", "b").otherwise("s"))


def column_states(pages: DataFrame, feed: FeedSpec) -> DataFrame:
    """What the latest copy of each file says about its columns, a row per place in its header.

    A document counts if it has rows and all are as wide as its header. Others
    give one row without a column, so that they replace earlier copies.
    """
    parsed = parse_block(latest_copies(pages), feed.block, "VARIANT", ("file_name", "fetched_at"))
    width = F.size("columns")
    sound = ~F.col("is_corrupt") & (F.size("data") > 0) & F.forall("data", lambda row: F.size(row) == width)
    header = F.when(F.coalesce(sound, F.lit(False)), F.col("columns"))
    placed = parsed.select("file_name", "fetched_at", "data", F.posexplode_outer(header).alias("place", "column_name"))
    kinds = F.transform("data", lambda row: _kind(F.get(row, F.col("place"))))
    return (placed.where("place is null or column_name is not null")
            .select(F.lit(feed.name).alias("feed"), "file_name", "fetched_at", "column_name", "place",
                    F.when(F.col("place").isNotNull(), kinds).alias("cells"))
            .select("feed", "file_name", "fetched_at", "column_name", "place",
                    F.size(F.filter("cells", lambda k: k == " ")).cast("bigint").alias("n_nulls"),
                    F.array_join(F.array_distinct("cells"), "").alias("kinds")))


def extend_catalog(pages: DataFrame, feed: FeedSpec, path: str) -> None:
    """Add landed documents to the catalog at ``path``; copies that it knows are not read again."""
    known = read_stored(pages.sparkSession, path, STATES).where(F.col("feed") == feed.name).select("file_name", "fetched_at")
    new = pages.join(known.distinct(), ["file_name", "fetched_at"], "left_anti")
    column_states(new, feed).coalesce(8).write.mode("append").parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """One row per feed and column: its type over all documents, and when and where it appeared."""
    newest = Window.partitionBy("feed", "file_name")
    states = (read_stored(spark, path, STATES).withColumn("_newest", F.max("fetched_at").over(newest))
              .where("fetched_at = _newest and column_name is not null"))
    files = states.groupBy("feed", "column_name", "file_name").agg(
        F.sum("n_nulls").alias("n_nulls"), F.collect_set("place").alias("places"), F.array_join(F.collect_set("kinds"), "").alias("kinds"))
    day = file_load_date("file_name")
    merged = files.groupBy("feed", "column_name").agg(
        F.translate(F.array_join(F.collect_set("kinds"), ""), " ", "").alias("kinds"), F.count(F.lit(1)).alias("n_documents"),
        F.sum("n_nulls").alias("n_nulls"),
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("bigint").alias("n_positions"),
        F.min(day).alias("first_seen"), F.max(day).alias("last_seen"))
    only = lambda letters: F.col("kinds").rlike(f"^[{letters}]+$")
    return merged.select("feed", "column_name",
                         F.when(only("i"), "bigint").when(only("in"), "double").when(only("b"), "boolean")
                         .otherwise("string").alias("data_type"),
                         "n_documents", "n_nulls", "n_positions", "first_seen", "last_seen")


def feed_column_catalog(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every column of the three feeds' documents. Pass the catalog's ``path`` to extend it."""
    path = path or run_folder(spark, "feed-columns")
    for feed in FEEDS.values():
        extend_catalog(read_table(spark, tables_dir, feed.table), feed, path)
    return read_catalog(spark, path)
