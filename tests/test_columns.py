"""The column catalog against a plain reading of the documents, whatever the batches."""

import json
from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from marketlake.operators.documents import BOARDS, FEEDS
from marketlake.plans import columns
from marketlake.session import read_table


class Number(str):
    """A JSON number in its own spelling."""


def plain_catalog(pages, feed):
    latest = {}
    for r in pages:
        if r.file_name not in latest or latest[r.file_name].fetched_at < r.fetched_at:
            latest[r.file_name] = r
    found = defaultdict(lambda: {"cells": [], "files": set(), "places": set()})
    for r in latest.values():
        try:
            block = json.loads(r.body, parse_int=Number, parse_float=Number)[feed.block]
            header, data = block["columns"], block["data"]
            sound = bool(data) and all(len(row) == len(header) for row in data)
        except (ValueError, KeyError, TypeError):
            continue
        for at, name in enumerate(header if sound else []):
            found[name]["cells"] += [row[at] for row in data]
            found[name]["files"].add(r.file_name)
            found[name]["places"].add(at)

    def type_of(cells):
        cells = [c for c in cells if c is not None]
        if cells and all(isinstance(c, Number) for c in cells):
            whole = all(c.lstrip("-").isdigit() and -2**63 <= int(c) < 2**63 for c in cells)
            return "bigint" if whole else "double"
        return "boolean" if cells and all(isinstance(c, bool) for c in cells) else "string"

    day = lambda name: datetime.strptime(name.split("_")[1][:8], "%Y%m%d").date()
    return {(feed.name, n, type_of(v["cells"]), len(v["files"]), v["cells"].count(None), len(v["places"]),
             min(map(day, v["files"])), max(map(day, v["files"]))) for n, v in found.items()}


def test_catalog_equals_plain_reading(spark, small):
    got = {tuple(r) for r in columns.feed_column_catalog(spark, small).collect()}
    want = set()
    for feed in FEEDS.values():
        want |= plain_catalog(read_table(spark, small, feed.table).collect(), feed)
    assert got == want


def test_batches_do_not_matter(spark, scratch):
    # made-up snapshots: types that widen, a repeated name, a column that moves, a later faulty copy
    bodies = [('["a","b","c"]', '[[1,true,null],[2,false,null]]'), ('["b","a","a"]', '[[true,1.5,3]]'), ('["a","b"]', '[["x",1]]'),
              ('["a"]', '[[1,2]]'), ('["c","d"]', '[[null,9223372036854775808]]')]
    rows = [(f"boards_2024010{i + 1}.json", datetime(2024, 2, 1), '{"boards":{"columns":%s,"data":%s}}' % b)
            for i, b in enumerate(bodies)] + [("boards_20240103.json", datetime(2024, 2, 2), "<html>")]
    pages = spark.createDataFrame(rows, "file_name string, fetched_at timestamp, body string").withColumn("size_bytes", F.length("body"))
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    columns.extend_catalog(pages, BOARDS, whole)
    for name, at, _ in reversed(rows):
        columns.extend_catalog(pages.where((F.col("file_name") == name) & (F.col("fetched_at") == at)), BOARDS, parts)
    columns.extend_catalog(pages, BOARDS, parts)  # again, all at once
    got = {tuple(r) for r in columns.read_catalog(spark, parts).collect()}
    assert got == {tuple(r) for r in columns.read_catalog(spark, whole).collect()} == plain_catalog(
        pages.collect(), BOARDS)
    assert {r[1]: r[2] for r in got} == {"a": "double", "b": "boolean", "c": "string", "d": "double"}
