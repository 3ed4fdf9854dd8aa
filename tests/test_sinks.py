"""JDBC sinks against an in-memory embedded Derby database (no server)."""

import uuid

import pytest

from marketlake.sinks.jdbc import JdbcTarget, append_jdbc, overwrite_jdbc


def _read(spark, target):
    return (spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table)
            .option("driver", target.driver).option("pushDownPredicate", "false").load())


def test_append_and_overwrite(spark):
    url = f"jdbc:derby:memory:sink{uuid.uuid4().hex[:8]};create=true"
    target = JdbcTarget(url=url, table="APP.QUOTES", driver="org.apache.derby.jdbc.EmbeddedDriver",
                        num_partitions=2)
    df = spark.createDataFrame([("MAIN", "S1", 1.5), ("MAIN", "S2", None)], "boardid string, secid string, v double")
    append_jdbc(df, target)
    append_jdbc(df, target)
    assert _read(spark, target).count() == 4          # appends have no key
    overwrite_jdbc(df.limit(1), target)
    assert _read(spark, target).count() == 1
    with pytest.raises(ValueError):
        overwrite_jdbc(df.where("false"), target)      # would wipe the table
    assert _read(spark, target).count() == 1
