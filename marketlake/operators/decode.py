"""Binding a document's row cells to named columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, LongType, StringType,
                               StructField, StructType)


def cell_at(i: int, cells: str = "cells") -> Column:
    """The i-th cell (0-based); NULL when the row is shorter."""
    return F.get(F.col(cells), F.lit(i))


def cell_named(name: str, cells: str = "cells", columns: str = "columns") -> Column:
    """The cell under header ``name``: the header of each document decides
    the position, so column order may change between documents."""
    pos = F.array_position(F.col(columns), F.lit(name)).cast("int")
    return F.when(pos > 0, F.get(F.col(cells), pos - F.lit(1)))


def decode_by_position(rows: DataFrame, names: list[str], keep: list[str],
                       after: list[str] = ()) -> DataFrame:
    """Cells bound to fixed names by position; the header is ignored."""
    return rows.select(*keep, *[cell_at(i).alias(n) for i, n in enumerate(names)], *after)


def decode_by_header(rows: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Cells bound to ``names`` through each row's own header, so column
    order may change between documents; a name absent from a header is NULL."""
    return rows.select(*keep, *[cell_named(n).alias(n) for n in names])


# Variant type names that hold whole numbers.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind_of(variant_type: str) -> str:
    t = variant_type.upper()
    if t in _INTEGER_KINDS or (t.startswith("DECIMAL(") and t.endswith(",0)")):
        return "integer"
    if t.startswith("DECIMAL") or t in ("DOUBLE", "FLOAT"):
        return "fraction"
    if t == "BOOLEAN":
        return "boolean"
    if t == "VOID":
        return "null"
    return "text"


def type_from_kinds(kinds: set[str]) -> DataType:
    """Column type from the kinds of its non-null cells: all whole numbers
    bigint, numbers with any fraction double, booleans boolean, otherwise
    (mixed, text, or all null) string."""
    kinds = kinds - {"null"}
    if not kinds:
        return StringType()
    if kinds == {"integer"}:
        return LongType()
    if kinds <= {"integer", "fraction"}:
        return DoubleType()
    if kinds == {"boolean"}:
        return BooleanType()
    return StringType()


def infer_variant_schema(rows: DataFrame) -> StructType:
    """Infer column names and types from variant cells of ``rows``
    (``columns`` header, ``cells`` array of variant). Cells are matched to
    names through each document's own header, and every row counts: cells
    are exploded and grouped by name on the cluster, and only one row per
    column returns to the driver. Columns keep their header order."""
    kinds = (rows.select("columns", F.posexplode("cells").alias("col_pos", "cell"))
             .select(F.get(F.col("columns"), F.col("col_pos")).alias("name"), "col_pos",
                     F.schema_of_variant("cell").alias("type"))
             .groupBy("name")
             .agg(F.min("col_pos").alias("col_pos"), F.collect_set("type").alias("types")))
    fields = []
    for r in sorted(kinds.collect(), key=lambda r: r["col_pos"]):
        field_type = type_from_kinds({_kind_of(t) for t in r["types"]})
        fields.append(StructField(r["name"], field_type, True))
    return StructType(fields)


def typed_variant_cell(name: str, data_type: DataType) -> Column:
    """The variant cell under header ``name`` read as ``data_type``; text
    keeps its value, numbers and booleans keep their JSON value."""
    return F.try_variant_get(cell_named(name), "$", data_type.simpleString())

