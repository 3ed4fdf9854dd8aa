"""What the columns of the warehouse hold: nulls, distinct values, extremes, the most frequent value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, StructField

from marketlake.plans.warehouse import loaded_tables


def _value(field: StructField) -> Column:
    """The column as text that differs exactly where its values do."""
    column = F.col(field.name)
    if field.dataType.typeName() in ("float", "double"):
        column = column.cast("double") + F.lit(0.0)  # negative zero is zero
    return column.cast("string")


def text_extremes(table: str, df: DataFrame) -> DataFrame:
    """Least and greatest value of each text and date column of one table.

    An aggregate without groups compares row by row. Within groups, Spark would
    sort all the text first and hold it in memory for that."""
    fields = [f for f in df.schema.fields if isinstance(f.dataType, (StringType, DateType))]
    pairs = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                      F.min(_value(f)).alias("min_text"), F.max(_value(f)).alias("max_text")) for f in fields]
    return df.agg(F.array(*pairs).alias("pairs")).select(F.explode("pairs").alias("pair")).select("pair.*")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column, of empty tables too.

    Cells are counted per value before the shuffle, so a frequent value costs
    one row per task; text and date columns are read once more for their extremes. ``min_number`` and ``max_number``
    are for numbers, ``min_text`` and ``max_text`` (by code point) for text and dates.
    """
    cells, columns = [], []
    for table, df in tables.items():
        fields = df.schema.fields
        numbers = {f.name: isinstance(f.dataType, NumericType) for f in fields}
        columns += [(table, f.name, numbers[f.name], isinstance(f.dataType, (StringType, DateType))) for f in fields]
        cells.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), _value(f).alias("value"))
            for f in fields])).alias("cell")).select("cell.*"))
    counts = reduce(DataFrame.unionByName, cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    spark = counts.sparkSession
    known, number = F.col("value").isNotNull(), F.col("value").try_cast("double")
    sums = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(~known, F.col("n"))).alias("n_nulls"), F.count("value").alias("n_distinct"),
        F.max(F.when(known, F.col("n"))).alias("top_count"), F.min(number).alias("min_number"), F.max(number).alias("max_number"))
    extremes = [text_extremes(t, df) for t, df in tables.items() if any(c[0] == t and c[3] for c in columns)]
    if extremes:
        sums = sums.join(reduce(DataFrame.unionByName, extremes), ["table_name", "column_name"], "left")
    else:
        sums = sums.withColumns({c: F.lit(None).cast("string") for c in ("min_text", "max_text")})
    every = spark.createDataFrame(columns, "table_name string, column_name string, is_number boolean, is_text boolean")
    return every.join(sums, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_nulls", "n_distinct", "top_count")],
        *[F.when(F.col("is_number"), F.col(c)).alias(c) for c in ("min_number", "max_number")],
        *[F.when(F.col("is_text"), F.col(c)).alias(c) for c in ("min_text", "max_text")])


def warehouse_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of all columns of the fifteen loaded warehouse tables."""
    return column_profile(loaded_tables(spark, tables_dir))
