"""Feed loads compared with the plain-Python reading of the same rules."""

import os
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

import brute
from marketlake.operators.documents import AGGREGATES, HISTORY
from marketlake.plans import audit, feeds
from marketlake.session import read_table


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_quote_history_equals_brute_force(spark, tables):
    got = Counter(tuple(r) for r in feeds.load_quote_history(spark, tables).collect())
    want = Counter(brute.history_rows(os.path.join(tables, "quote_pages.parquet")))
    assert got == want


def test_quote_history_columns(spark, small):
    df = feeds.load_quote_history(spark, small)
    assert df.columns == ["load_date", *feeds.HISTORY_COLUMNS]
    assert all(t == "string" for _, t in df.dtypes[1:])


def test_market_aggregates_equal_brute_force(spark, tables):
    df = feeds.load_market_aggregates(spark, tables)
    assert df.columns == feeds.AGGREGATES_COLUMNS
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(brute.aggregate_rows(os.path.join(tables, "market_pages.parquet")))
    assert got == want


def test_board_snapshot_equals_brute_force(spark, tables):
    df = feeds.load_board_snapshot(spark, tables)
    ld, names, kinds, rows = brute.board_snapshot(os.path.join(tables, "board_pages.parquet"))
    assert df.columns == ["load_date", *names]
    assert [t for _, t in df.dtypes[1:]] == kinds
    assert Counter(tuple(r) for r in df.collect()) == Counter(rows)


def test_feed_load_audit_equals_brute_force(spark, tables):
    starts = {"history": date(2023, 12, 1), "aggregates": date(2024, 1, 1), "boards": date(2024, 2, 1)}
    end = date(2025, 1, 5)
    df = audit.feed_load_audit(spark, tables, starts, end)
    got = {(r.feed, r.load_date): (r.status, r.n_docs, r.n_rows) for r in df.collect()}
    paths = {f: os.path.join(tables, f"{spec.table}.parquet") for f, spec in audit.FEEDS.items()}
    assert got == brute.audit(paths, starts, end)
    msgs = {r.status: r.message for r in df.collect()}
    assert msgs["ok"] is None and msgs["empty"] is None
    assert "missing" in msgs["missing"] and "history" in df.where("feed = 'history' AND status = 'missing'").first().message


def test_pending_and_requests(spark, small):
    starts = {n: date(2024, 1, 1) for n in audit.FEEDS}
    pending = audit.feed_pending_dates(spark, small, starts).collect()
    for feed in audit.FEEDS:
        days = sorted(r.load_date for r in pending if r.feed == feed)
        flags = {r.load_date: r.blocked for r in pending if r.feed == feed}
        assert all(flags[d] == (d != days[0]) for d in days)
    reqs = audit.feed_request_list(spark, small, {"history": "https://x/h"}, starts).collect()
    r = next(r for r in reqs if r.feed == "history")
    assert r.url == f"https://x/h?date={r.load_date:%Y-%m-%d}"
    assert r.file_name == f"history_{r.load_date:%Y%m%d}_000000.json"
    b = next(r for r in reqs if r.feed == "boards")
    assert b.file_name == f"boards_{b.load_date:%Y%m%d}.json"


def test_faulty_documents(spark, tables):
    df = audit.feed_faulty_documents(spark, tables)
    got = {(r.feed, r.file_name): r.status for r in df.collect()}
    want = {}
    for feed, spec in audit.FEEDS.items():
        for name, st in brute.doc_statuses(os.path.join(tables, f"{spec.table}.parquet"), spec.block).items():
            if st in brute.FAULTS:
                want[(feed, name)] = st
    assert got == want


def test_repeated_files(spark, tables):
    import pyarrow.parquet as pq
    df = audit.repeated_feed_files(spark, tables)
    got = {(r.feed, r.file_name): (r.n_copies, r.n_versions, r.changed) for r in df.collect()}
    want = {}
    for feed, spec in audit.FEEDS.items():
        groups = {}
        for row in pq.read_table(os.path.join(tables, f"{spec.table}.parquet")).to_pylist():
            groups.setdefault(row["file_name"], []).append(row["body"])
        for name, bodies in groups.items():
            if len(bodies) > 1:
                want[(feed, name)] = (len(bodies), len(set(bodies)), len(set(bodies)) > 1)
    assert got == want


def test_land_documents_replaces_only_refetched_files(spark, scratch):
    from datetime import datetime
    schema = "feed string, load_date date, file_name string, fetched_at timestamp, size_bytes bigint, body string"
    d = date(2024, 1, 3)
    first = spark.createDataFrame([("history", d, "history_20240103_000000.json", datetime(2024, 1, 4), 2, "p1"),
                                   ("history", d, "history_20240103_000100.json", datetime(2024, 1, 4), 2, "p2")], schema)
    audit.land_documents(first, scratch)
    again = spark.createDataFrame([("history", d, "history_20240103_000100.json", datetime(2024, 1, 5), 3, "p2b")], schema)
    landed = audit.land_documents(again, scratch)
    assert sorted((r.file_name, r.body) for r in landed.collect()) == [
        ("history_20240103_000000.json", "p1"), ("history_20240103_000100.json", "p2b")]
    older = spark.createDataFrame([("history", d, "history_20240103_000100.json", datetime(2024, 1, 4, 1), 3, "old")], schema)
    landed = audit.land_documents(older, scratch)
    assert sorted(r.body for r in landed.collect()) == ["p1", "p2b"]


def test_landing_latency(spark, small):
    import pyarrow.parquet as pq
    rows = audit.feed_landing_latency(spark, small).where("feed = 'history'").collect()
    pages = pq.read_table(os.path.join(small, "quote_pages.parquet")).to_pylist()
    by_day = {}
    for p in pages:
        d = brute.load_date_of(p["file_name"])
        if d is not None:
            by_day.setdefault(d, []).append(p)
    assert {r.load_date for r in rows} == set(by_day)
    for r in rows:
        ps = by_day[r.load_date]
        assert r.n_landings == len(ps) and r.n_files == len({p["file_name"] for p in ps})
        first = min(p["fetched_at"] for p in ps).replace(tzinfo=None)
        assert r.first_fetched_at == first
        expect = (first - __import__("datetime").datetime.combine(r.load_date, __import__("datetime").time())).total_seconds() / 3600
        assert abs(r.hours_to_first - expect) < 1e-9


def test_missing_pages(spark, medium, scratch):
    """Pages taken out of the middle are found; first, last and empty days are not reported."""
    for feed in (HISTORY, AGGREGATES):
        read_table(spark, medium, feed.table).write.parquet(f"{scratch}/{feed.table}.parquet")
    body = read_table(spark, medium, "quote_pages").where("size_bytes > 1000").first().body
    empty = '{"history": {"columns": [], "data": []}}'
    # Made-up landings of a year that the tables lack.
    pages = [(d, p, empty if d == 4 else body) for d in (1, 2, 3, 4, 5, 7) for p in (0, 100, 200)
             if (d, p) not in {(2, 100), (3, 100), (4, 0), (1, 200), (7, 200)}]
    rows = [(f"history_2030010{d}_{p:06}.json", body, len(body)) for d, p, body in pages]
    made = spark.createDataFrame(rows + rows[:2], "file_name string, body string, size_bytes bigint").withColumn("fetched_at", F.current_timestamp())
    made.select(*read_table(spark, medium, "quote_pages").columns).write.mode("append").parquet(f"{scratch}/quote_pages.parquet")
    got = audit.feed_missing_pages(spark, scratch).collect()
    assert sorted((r.feed, r.file_name, r.n_present, r.status) for r in got if r.load_date.year == 2030) == [
        ("history", "history_20300102_000100.json", 2, "ok"), ("history", "history_20300103_000100.json", 2, "ok")]
    names = {f: {r.file_name for r in read_table(spark, medium, f"{t}_pages").select("file_name").collect()}
             for f, t in (("history", "quote"), ("aggregates", "market"))}
    status = {(r.feed, r.load_date): r.status for r in audit.feed_load_audit(spark, medium).collect()}
    want = set()
    for feed, landed in names.items():
        split = {tuple(n[:-5].rsplit("_", 2)[1:]) for n in landed}
        for page in {p for _, p in split}:
            on = {d for d, p in split if p == page}
            want |= {(feed, f"{feed}_{d}_{page}.json") for d in {d for d, _ in split} - on if min(on) < d < max(on)
                     and status[feed, datetime.strptime(d, "%Y%m%d").date()] != "empty"}
    assert {(r.feed, r.file_name) for r in got if r.load_date.year != 2030} == want
