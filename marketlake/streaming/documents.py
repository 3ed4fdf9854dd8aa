"""A stored feed table kept equal to the batch load of every document seen.

Each batch appends one segment: the rows of its new documents (``rows/``) and an
entry per file with its status (``files/``). Nothing stored is rewritten, so a
batch with one file writes that file's rows, whatever its day already holds. A
copy of a file wins when its ``fetched_at`` is later than that of all copies
before it; readers leave out the rows of copies that have lost, and a faulty or
empty winner has none. An identical or older copy adds nothing.

A segment counts once its file entries are stored, after its rows. A batch that
failed in between is repeated, and what it left is never read. After
``COMPACT_AFTER`` segments the current rows are written as one on the other of
two sides, which replaces what was there before. Readers move to it when its
file entries are complete; the side they come from stays until the next time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from marketlake.operators.documents import FeedSpec, classify
from marketlake.operators.latest import latest_rows
from marketlake.plans.audit import audit_message, day_status
from marketlake.plans.feeds import LINEAGE, aggregate_rows, quote_rows
from marketlake.schemas import flat_schema
from marketlake.sinks.files import distinct_values, read_stored

REGISTRY_SCHEMA = flat_schema(
    "file_name string, fetched_at timestamp, size_bytes bigint, status string, n_rows bigint, "
    "load_date date")
ENTRY_SCHEMA = flat_schema("file_name string, fetched_at timestamp, size_bytes bigint, status string, n_rows bigint, "
                           "load_date date, version bigint, side int, segment string")
AUDIT_SCHEMA = flat_schema(
    "feed string, status string, n_docs bigint, n_rows bigint, message string, load_date date")

PARSED_DOCUMENT = ("file_name string, fetched_at timestamp, load_date date, status string, columns array<string>, "
                   "data array<array<string>>")


def rows_of(feed: FeedSpec, classified: DataFrame) -> DataFrame:
    if feed.name == "history":
        return quote_rows(classified)
    if feed.name == "aggregates":
        return aggregate_rows(classified)
    raise ValueError(f"feed {feed.name} keeps a snapshot, not rows")


class DocumentStore:
    """The stored table of one feed (history or aggregates) under ``root``."""

    COMPACT_AFTER = 50

    def __init__(self, spark: SparkSession, feed: FeedSpec, root: str):
        self.spark, self.feed, self.root = spark, feed, root.rstrip("/")

    def _entries(self) -> tuple[int, DataFrame]:
        """The version that readers use and its file entries, lost copies included."""
        entries = read_stored(self.spark, f"{self.root}/files", ENTRY_SCHEMA)
        version = entries.agg(F.max("version")).first()[0] or 0
        return version, entries.where(F.col("version") == version)

    def _write(self, version: int, rows: DataFrame, files: DataFrame, mode: str) -> None:
        """Store rows, then file entries, as one segment; ``overwrite`` replaces the version's whole side."""
        entries = files.select(*REGISTRY_SCHEMA.names, F.lit(version).cast("bigint").alias("version"))
        # Only the few fields of an entry go to the task that writes them; the documents stay where they are.
        segment = F.lit(f"s{uuid.uuid4().hex[:12]}").alias("segment")
        for table, part in (("rows", rows.hint("rebalance").sortWithinPartitions("load_date")), ("files", entries.repartition(1))):
            (part.select("*", segment).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("segment")
             .parquet(f"{self.root}/{table}/side={version % 2}"))

    def apply(self, landed: DataFrame) -> list:
        """Merge landed documents (``file_name, fetched_at, size_bytes,
        body``); returns the days of those that are new."""
        version, entries = self._entries()
        newest = entries.groupBy("file_name").agg(F.max("fetched_at").alias("_stored"))
        fresh = (classify(landed.select("file_name", "fetched_at", "size_bytes", "body"), self.feed)
                 .join(newest, "file_name", "left")
                 .where(F.col("_stored").isNull() | (F.col("fetched_at") > F.col("_stored"))).drop("_stored").persist())
        try:
            days = distinct_values(fresh, "load_date")
            if days:
                n_segments = entries.select("segment").distinct().count()
                self._write(version, rows_of(self.feed, fresh), fresh, "append")
                if n_segments + 1 >= self.COMPACT_AFTER:
                    self.compact()
            return days
        finally:
            fresh.unpersist()

    def compact(self) -> None:
        """Write the current rows and file entries as one segment on the other side."""
        self._write(self._entries()[0] + 1, self.rows_with_lineage(), self.registry(), "overwrite")

    def rows_with_lineage(self) -> DataFrame:
        """Current rows with the columns that tie them to their document."""
        version, entries = self._entries()
        segments = [r[0] for r in entries.select("segment").distinct().collect()]
        lost = entries.withColumn("_latest", F.max("fetched_at").over(Window.partitionBy("file_name"))).where(
            "fetched_at < _latest").select("file_name", "segment")
        documents = self.spark.createDataFrame([], PARSED_DOCUMENT)
        schema = StructType(rows_of(self.feed, documents).schema.fields).add("side", IntegerType()).add("segment", StringType())
        stored = read_stored(self.spark, f"{self.root}/rows", schema).where(
            (F.col("side") == version % 2) & F.col("segment").isin(segments))
        return stored.join(lost, ["file_name", "segment"], "left_anti").drop("side", "segment")

    def rows(self) -> DataFrame:
        """Current rows without lineage columns, ``load_date`` first."""
        current = self.rows_with_lineage().drop(*LINEAGE)
        return current.select("load_date", *[c for c in current.columns if c != "load_date"])

    def registry(self) -> DataFrame:
        """The latest copy of every file seen, with its status."""
        return latest_rows(self._entries()[1].select(*REGISTRY_SCHEMA.names), ["file_name"], ["fetched_at"]).select(
            *REGISTRY_SCHEMA.names)

    def audit(self) -> DataFrame:
        """Status and counts of every day that has files. It rests on the file
        entries, which are stored after the rows they describe."""
        return (day_status(self.registry().withColumn("feed", F.lit(self.feed.name)))
                .withColumn("message", audit_message()).select(*AUDIT_SCHEMA.names))
