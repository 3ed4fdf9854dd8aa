"""marketlake: exchange-feed loading and a retail-banking warehouse on Spark.

Two parts share one package:

* Exchange feeds. Daily JSON documents (quote history, market aggregates and
  trading boards) are parsed, validated and turned into tables, in batch or as
  a file stream, with a per-day audit of what loaded and what did not.
* Banking warehouse. Source extracts are conformed to a declared star schema
  of eleven dimensions and four facts, stored sorted by their keys and
  registered in a catalog database so they answer Spark SQL.

Every function takes and returns Spark DataFrames; the heavy work runs as
Spark jobs (scans, joins, aggregations, windows, streaming state).
"""

__version__ = "0.1.0"
