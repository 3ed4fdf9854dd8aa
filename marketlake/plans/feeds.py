"""Loading the three exchange feeds from landed documents.

* Quote history: 23 text columns bound by position, header ignored.
* Market aggregates: cells bound by header name, typed, with a report day.
* Boards: the latest valid snapshot, names and types from the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.dates import parse_date, parse_timestamp, report_date
from marketlake.functions.numbers import text_to_double, text_to_long
from marketlake.operators.decode import (cell_named, decode_by_position, infer_variant_schema,
                                         typed_variant_cell)
from marketlake.operators.documents import (AGGREGATES, BOARDS, HISTORY, FeedSpec, classify,
                                            ok_rows)
from marketlake.session import read_table

# Quote-history columns, in the order the provider sends them.
HISTORY_COLUMNS = [
    "boardid", "tradedate", "shortname", "secid", "numtrades", "value", "open", "low",
    "high", "legalcloseprice", "waprice", "close", "volume", "marketprice2",
    "marketprice3", "admittedquote", "mp2valtrd", "marketprice3tradesvalue",
    "admittedvalue", "waval", "tradingsession", "currencyid", "trendclspr",
]

AGGREGATES_COLUMNS = ["load_date", "market_name", "market_title", "engine", "tradedate",
                      "secid", "value", "volume", "numtrades", "updated_at", "report_date"]

# Columns that tie a loaded row to its document: used to order versions.
LINEAGE = ["file_name", "row_pos"]


def feed_documents(spark: SparkSession, tables_dir: str, feed: FeedSpec) -> DataFrame:
    """Latest copy of each landed file of a feed, parsed and classified."""
    return classify(read_table(spark, tables_dir, feed.table), feed)


# ---------------------------------------------------------------- history

def quote_rows(classified: DataFrame) -> DataFrame:
    """Quote rows of ok history documents, with lineage columns.

    Cells are text exactly as the JSON parser prints them: strings as
    given, integers in their digits, other numbers as the shortest double
    text (``1.50`` gives ``1.5``)."""
    return decode_by_position(ok_rows(classified), HISTORY_COLUMNS, keep=["load_date"],
                              after=LINEAGE)


def load_quote_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote rows with lineage (file name and position in the document)."""
    return quote_rows(feed_documents(spark, tables_dir, HISTORY))


def load_quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote row of every valid history document, as 23 text columns
    plus the document's load date. Empty and faulty documents add nothing."""
    return load_quote_history_rows(spark, tables_dir).drop(*LINEAGE)


# ------------------------------------------------------------- aggregates

def aggregate_rows(classified: DataFrame) -> DataFrame:
    """Typed aggregate rows of ok documents, cells found by header name."""
    rows = ok_rows(classified)
    updated = parse_timestamp(cell_named("updated_at"))
    return rows.select(
        "load_date",
        cell_named("market_name").alias("market_name"),
        cell_named("market_title").alias("market_title"),
        cell_named("engine").alias("engine"),
        parse_date(cell_named("tradedate")).alias("tradedate"),
        cell_named("secid").alias("secid"),
        text_to_double(cell_named("value")).alias("value"),
        text_to_long(cell_named("volume")).alias("volume"),
        text_to_long(cell_named("numtrades")).alias("numtrades"),
        updated.alias("updated_at"),
        report_date(updated).alias("report_date"),
        *LINEAGE,
    )


def load_market_aggregates_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_rows(feed_documents(spark, tables_dir, AGGREGATES))


def load_market_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aggregate row of every valid document, typed: ``tradedate``
    a date, ``updated_at`` a timestamp, ``report_date`` its midnight."""
    return load_market_aggregates_rows(spark, tables_dir).drop(*LINEAGE)


# ----------------------------------------------------------------- boards

def board_rows(classified: DataFrame, up_to=None) -> DataFrame:
    """Rows of the valid board documents (variant cells), optionally only
    those with ``load_date <= up_to``."""
    docs = classified
    if up_to is not None:
        docs = docs.where(F.col("load_date") <= F.lit(up_to))
    return ok_rows(docs)


def latest_snapshot(rows: DataFrame) -> DataFrame:
    """Typed rows of the valid snapshot with the latest load date. Column
    names follow its header; each type is inferred from all its cells."""
    newest = rows.agg(F.max("load_date")).first()[0]
    chosen = rows.where(F.col("load_date") == F.lit(newest))
    return typed_board_rows(chosen)


def typed_board_rows(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Variant board rows turned into typed columns named by the header;
    each type is inferred from every row given."""
    schema = infer_variant_schema(rows)
    cols = [typed_variant_cell(f.name, f.dataType).alias(f.name) for f in schema.fields]
    return rows.select("load_date", *extra, *cols)


def load_board_snapshot_rows(classified: DataFrame, up_to=None) -> DataFrame:
    # several actions read these rows (emptiness, newest day, types): parse once
    rows = board_rows(classified, up_to).checkpoint(eager=True)
    if rows.isEmpty():
        return rows.select("load_date")
    return latest_snapshot(rows)


def load_board_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boards of the newest valid daily snapshot. A board absent from it
    is absent here: the snapshot replaces, it does not merge."""
    return load_board_snapshot_rows(feed_documents(spark, tables_dir, BOARDS))
