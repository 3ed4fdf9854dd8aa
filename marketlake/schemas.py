"""Building flat schemas at import time, before any session exists."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

# Spark SQL names of the flat types these schemas use.
TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampType(),
}


def flat_schema(spec: str) -> StructType:
    """``"a string, b bigint"`` as a nullable StructType of flat types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, TYPES[type_name], True))
    return StructType(fields)
