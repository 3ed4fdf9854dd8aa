"""Writing tables to a relational database over JDBC.

Appends have no key: reloading a day appends it again, so repeatable loads
use the partitioned Parquet sink instead. Each partition commits on its own
connection; ``num_partitions`` caps concurrent connections.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str                      # schema-qualified table name
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    num_partitions: int = 8
    options: dict[str, str] = field(default_factory=dict)


def _writer(df: DataFrame, target: JdbcTarget):
    opts = {"url": target.url, "dbtable": target.table,
            "numPartitions": str(target.num_partitions), **target.options}
    if target.user is not None:
        opts["user"] = target.user
    if target.password is not None:
        opts["password"] = target.password
    if target.driver is not None:
        opts["driver"] = target.driver
    return df.write.format("jdbc").options(**opts)


def append_jdbc(df: DataFrame, target: JdbcTarget) -> None:
    """Append rows, creating the table on first write."""
    _writer(df, target).mode("append").save()


def overwrite_jdbc(df: DataFrame, target: JdbcTarget, allow_empty: bool = False) -> None:
    """Replace the table's rows and schema. An empty frame would wipe the
    table, so it is refused unless ``allow_empty``."""
    if not allow_empty and df.isEmpty():
        raise ValueError(f"refusing to overwrite {target.table} with no rows")
    _writer(df, target).mode("overwrite").save()
