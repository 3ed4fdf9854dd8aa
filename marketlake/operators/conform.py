"""Conforming rows to a declared table schema.

A declared column has a warehouse type (unsigned widths, dates, text,
floats) and a nullability. A row is accepted when every non-nullable column
is non-null and every unsigned integer lies in its range; otherwise it is
rejected with the sorted names of the failing columns. Both outcomes come
from one pass over the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark type for each declared warehouse type.
SPARK_TYPES = {
    "UInt8": "smallint",
    "UInt16": "int",
    "UInt32": "bigint",
    "UInt64": "decimal(20,0)",
    "Float32": "float",
    "Float64": "double",
    "String": "string",
    "Date": "date",
}

# Value range of each unsigned type.
UNSIGNED_RANGES = {
    "UInt8": (0, 255),
    "UInt16": (0, 65535),
    "UInt32": (0, 4294967295),
    "UInt64": (0, 18446744073709551615),
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    kind: str
    nullable: bool = False

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    sort_key: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.spark_type}" for c in self.columns)


def _fails(c: ColumnSpec) -> Column:
    value = F.col(c.name)
    bad = F.lit(False) if c.nullable else value.isNull()
    if c.kind in UNSIGNED_RANGES:
        lo, hi = UNSIGNED_RANGES[c.kind]
        exact = value.cast("decimal(38,6)")
        out_of_range = ((exact < F.lit(lo)) | (exact > F.expr(f"CAST('{hi}' AS DECIMAL(38,0))"))
                        | (exact != F.floor(exact)))
        bad = bad | (value.isNotNull() & F.coalesce(out_of_range, F.lit(True)))
    return bad


def with_failures(df: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` projected to the spec's columns (and ``keep``) plus
    ``_failed``: the sorted names of columns that break their declaration
    (empty when none)."""
    flags = F.array(*[F.when(_fails(c), F.lit(c.name)) for c in spec.columns])
    failed = F.array_sort(F.array_distinct(F.array_compact(flags)))
    return df.select(*spec.names, *keep, failed.alias("_failed"))


def accepted(checked: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows without failures, cast to the declared types, and ``keep`` as it is."""
    return (checked.where(F.size("_failed") == 0)
            .select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns], *keep))


def rejected(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows with failures: table, first column as decimal text, failures."""
    key = spec.columns[0].name
    return (checked.where(F.size("_failed") > 0)
            .select(F.lit(spec.name).alias("table_name"),
                    F.col(key).cast("decimal(38,0)").cast("string").alias("row_key"),
                    F.col("_failed").alias("failed_columns")))


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` for ``df`` against ``spec``."""
    checked = with_failures(df, spec)
    return accepted(checked, spec), rejected(checked, spec)
