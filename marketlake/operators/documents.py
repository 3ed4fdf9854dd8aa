"""Landed feed documents: latest copy per file, one JSON parse, status.

A document is a JSON object of named blocks, each ``{"columns": [...],
"data": [[...], ...]}``. A feed reads one block and ignores the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import file_load_date


@dataclass(frozen=True)
class FeedSpec:
    """What differs between the three exchange feeds."""

    name: str            # feed name used in audit rows and file prefixes
    table: str           # landed document table
    block: str           # JSON block the feed reads
    start: date          # first day of the feed's backfill
    paged: bool          # whether file names carry a first-row suffix
    cell_type: str       # how cells are parsed: text, or variant for typing


# The three feeds and their backfill start days.
HISTORY = FeedSpec("history", "quote_pages", "history", date(2018, 1, 1), True, "STRING")
AGGREGATES = FeedSpec("aggregates", "market_pages", "aggregates", date(2018, 1, 1), True, "STRING")
BOARDS = FeedSpec("boards", "board_pages", "boards", date(2013, 1, 1), False, "VARIANT")
FEEDS = {f.name: f for f in (HISTORY, AGGREGATES, BOARDS)}

# Names the aggregates header must contain.
AGGREGATES_REQUIRED = ("market_name", "market_title", "engine", "tradedate", "secid",
                       "value", "volume", "numtrades", "updated_at")
# Width of a quote-history row.
HISTORY_WIDTH = 23

# Document and day statuses, in the order a day reports them.
FAULT_STATUSES = ("corrupt", "no_block", "bad_shape", "missing")
DONE_STATUSES = ("ok", "empty")

# Above this many repeated file names the de-duplication shuffles all copies
# instead of broadcasting the repeated names.
REPEATED_BROADCAST_LIMIT = 1_000_000


def latest_copies(pages: DataFrame, limit: int = REPEATED_BROADCAST_LIMIT) -> DataFrame:
    """One row per ``file_name``: the copy with the latest ``fetched_at``.

    Most files land once. The names that landed more than once are found
    by a narrow aggregate over ``(file_name, fetched_at)``; when they are
    few (counted, not assumed) they are broadcast, so document bodies are
    never shuffled. For Parquet input the aggregate also picks the exact
    surviving copy by its physical position (file and row index, stable
    across task retries), and a single scan keeps it; otherwise single and
    repeated copies are taken apart and only the repeated ones shuffled.
    Past the limit every copy is shuffled by name.
    """
    try:
        tagged = pages.select("*", F.col("_metadata.file_path").alias("_path"),
                              F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        tagged = None
    if tagged is not None:
        pick = F.max(F.struct("fetched_at", "_path", (-F.col("_row")).alias("_neg")))
        counts = tagged.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"), pick.alias("_pick"))
        repeated = counts.where(F.col("_n") > 1).select(
            "file_name", F.col("_pick._path").alias("_keep_path"), (-F.col("_pick._neg")).alias("_keep_row"))
        if repeated.count() <= limit:
            joined = tagged.join(F.broadcast(repeated), "file_name", "left")
            keep = F.col("_keep_path").isNull() | ((F.col("_path") == F.col("_keep_path"))
                                                   & (F.col("_row") == F.col("_keep_row")))
            return joined.where(keep).select(*pages.columns)
    else:
        counts = (pages.groupBy("file_name")
                  .agg(F.count(F.lit(1)).alias("_n"), F.max("fetched_at").alias("_latest")))
        repeated = counts.where(F.col("_n") > 1).select("file_name", "_latest")
        if repeated.count() <= limit:
            names = F.broadcast(repeated)
            once = pages.join(names, "file_name", "left_anti")
            again = (pages.join(names, "file_name")
                     .where(F.col("fetched_at") == F.col("_latest"))
                     .drop("_latest")
                     .dropDuplicates(["file_name"]))
            return once.unionByName(again)
    others = [c for c in pages.columns if c != "file_name"]
    return (pages.groupBy("file_name")
            .agg(F.max_by(F.struct(*others), F.col("fetched_at")).alias("_r"))
            .select("file_name", "_r.*"))


def block_schema(block: str, cell_type: str = "STRING") -> str:
    return (f"document ARRAY<STRUCT<`{block}`: STRUCT<columns: ARRAY<STRING>, data: ARRAY<ARRAY<{cell_type}>>>>>, "
            "length BIGINT, _corrupt_record STRING")


def parse_block(docs: DataFrame, block: str, cell_type: str = "STRING",
                keep: tuple[str, ...] = ("file_name", "fetched_at", "size_bytes")) -> DataFrame:
    """Parse each body once and keep one block as ``columns`` and ``data``.

    The parse is wrapped in a one-element generator. A generator is a fence
    the optimizer does not push filters through, so later filters on the
    document status read the parsed struct instead of re-parsing the body
    (a projected ``from_json`` would be copied into every pushed filter).
    The parser ignores text that follows a complete root value, so the body is
    parsed as the only element of an array, with its length in a field behind
    it: text after the document breaks the array, adds an element or cuts the
    length off.
    Adds ``is_empty_body``, ``is_corrupt``, ``has_block``, ``columns``, ``data``.
    """
    inside = F.concat(F.lit('{"document":['), F.col("body"), F.lit('],"length":'), F.length("body"), F.lit("}"))
    parsed = F.from_json(inside, block_schema(block, cell_type),
                         {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"})
    kept = [c for c in keep if c in docs.columns]
    staged = docs.select(*kept, F.length("body").alias("_length"), F.explode(F.array(parsed)).alias("_doc"))
    doc, body = F.col("_doc"), F.get("_doc.document", F.lit(0))
    whole = (F.size(doc["document"]) == 1) & (doc["length"] == F.col("_length")) & doc["_corrupt_record"].isNull()
    return staged.select(
        *kept,
        (F.col("_length") == 0).alias("is_empty_body"),
        (body.isNull() | ~F.coalesce(whole, F.lit(False))).alias("is_corrupt"),
        body[block].isNotNull().alias("has_block"),
        body[block]["columns"].alias("columns"),
        body[block]["data"].alias("data"),
    )


def shape_ok(feed: FeedSpec) -> Column:
    """True when every data row has the width the feed needs."""
    data, columns = F.col("data"), F.col("columns")
    if feed.name == "history":
        return ~F.exists(data, lambda r: F.coalesce(F.size(r), F.lit(-1)) != HISTORY_WIDTH)
    named = columns.isNotNull() & ~F.exists(columns, lambda name: name.isNull())
    width_ok = F.coalesce(named & ~F.exists(
        data, lambda r: F.coalesce(F.size(r), F.lit(-1)) != F.size(columns)), F.lit(False))
    if feed.name == "aggregates":
        header_ok = F.forall(F.array(*[F.lit(n) for n in AGGREGATES_REQUIRED]),
                             lambda n: F.coalesce(F.array_contains(columns, n), F.lit(False)))
        return header_ok & width_ok
    return width_ok


def document_status(feed: FeedSpec) -> Column:
    """Status of one parsed document: missing (empty body), corrupt (not a
    JSON object), no_block, empty (data [], null or absent), bad_shape, ok."""
    return (F.when(F.col("is_empty_body"), "missing")
             .when(F.col("is_corrupt"), "corrupt")
             .when(~F.col("has_block"), "no_block")
             .when(F.coalesce(F.size("data"), F.lit(-1)) <= 0, "empty")
             .when(~shape_ok(feed), "bad_shape")
             .otherwise("ok"))


def classify(docs: DataFrame, feed: FeedSpec, keep_body: bool = False) -> DataFrame:
    """Latest copy of every landed file, parsed, with ``load_date`` and
    ``status``. ``docs`` has ``file_name, fetched_at, size_bytes, body``."""
    keep = ("file_name", "fetched_at", "size_bytes") + (("body",) if keep_body else ())
    parsed = parse_block(latest_copies(docs), feed.block, feed.cell_type, keep)
    return (parsed
            .withColumn("load_date", file_load_date("file_name"))
            .withColumn("status", document_status(feed))
            .withColumn("n_rows", F.when(F.col("status") == "ok", F.size("data")).otherwise(F.lit(0))))


def ok_rows(classified: DataFrame) -> DataFrame:
    """One row per data element of the ok documents, repeats kept, with
    ``row_pos`` (position in its document) and ``cells``."""
    return (classified.where(F.col("status") == "ok")
            .select("load_date", "file_name", "fetched_at", "columns",
                    F.posexplode("data").alias("row_pos", "cells")))
