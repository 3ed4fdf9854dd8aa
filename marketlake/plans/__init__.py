"""End-to-end jobs. Each public job ``name(spark, tables_dir, ...)`` reads
source tables from ``tables_dir`` (``<table>.parquet`` files) and returns a
DataFrame; the DataFrame-level steps it is built from are exposed too."""
