"""Sinks: JDBC tables, partitioned Parquet with partition-level rewrites."""
