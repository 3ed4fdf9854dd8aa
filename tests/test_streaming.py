"""Streams reproduce the batch results, across stops, restarts and replays."""

from collections import Counter
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from compare import same_rows
from marketlake.plans import feeds, market, warehouse
from marketlake.session import read_table
from marketlake.streaming import feeds as sf
from marketlake.streaming import transactions as st


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        q.stop()


def _stage(spark, table, column, n, arrivals, start):
    df = read_table(spark, table[0], table[1])
    micros = F.unix_micros(F.col(column))
    edges = df.select(micros.alias("t")).approxQuantile("t", [i / n for i in range(1, n)], 0.0)
    batch = sum((F.when(micros > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    staged = df.withColumn("_b", batch)
    for i in range(n):
        staged.where(F.col("_b") == i).drop("_b").write.mode("append").parquet(arrivals)
        _drain(start())


def test_quote_stream_equals_batch_with_restarts(spark, small, scratch):
    arrivals, root, ckpt, archive = (f"{scratch}/in", f"{scratch}/t", f"{scratch}/c", f"{scratch}/arch")
    _stage(spark, (small, "quote_pages"), "fetched_at", 3, arrivals,
           lambda: sf.start_feed_stream(spark, "history", arrivals, root, ckpt, archive))
    got = sf.DocumentStore(spark, sf.FEEDS["history"], root).rows()
    assert got.columns == feeds.load_quote_history(spark, small).columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, feeds.load_quote_history(spark, small).collect()))
    audit = sf.DocumentStore(spark, sf.FEEDS["history"], root).audit()
    assert audit.where("status = 'ok'").count() > 0


def test_document_store_refetch_and_replay(spark, scratch):
    """A later copy replaces a file's rows, an older copy is ignored, a
    faulty later copy removes them, and replaying a batch changes nothing."""
    store = sf.DocumentStore(spark, sf.FEEDS["aggregates"], scratch)
    header = '["market_name","market_title","engine","tradedate","secid","value","volume","numtrades","updated_at"]'

    def doc(secid, ts, body=None):
        # a made-up aggregates page for the test
        body = body or ('{"aggregates":{"columns":%s,"data":[["shares","S","stock","2024-01-03","%s",1.5,10,2,'
                        '"2024-01-03 18:00:00"]]}}' % (header, secid))
        return spark.createDataFrame([("aggregates_20240103_000000.json", ts, len(body), body)],
                                     "file_name string, fetched_at timestamp, size_bytes bigint, body string")

    store.apply(doc("A", datetime(2024, 1, 4)))
    store.apply(doc("B", datetime(2024, 1, 5)))
    assert [r.secid for r in store.rows().collect()] == ["B"]
    store.apply(doc("C", datetime(2024, 1, 4, 12)))          # older copy arrives late
    assert [r.secid for r in store.rows().collect()] == ["B"]
    store.apply(doc("B", datetime(2024, 1, 5)))              # replay of the same batch
    assert [r.secid for r in store.rows().collect()] == ["B"]
    store.apply(doc("X", datetime(2024, 1, 6), body="<html>error</html>"))
    assert store.rows().count() == 0
    assert store.audit().first().status == "corrupt"


def test_document_store_appends_and_compacts(spark, scratch, monkeypatch):
    """A batch writes its own files' rows only; compacting changes nothing for readers."""
    monkeypatch.setattr(sf.DocumentStore, "COMPACT_AFTER", 5)
    store = sf.DocumentStore(spark, sf.FEEDS["history"], scratch)
    assert store.rows().count() == 0
    row = '["MAIN","2024-01-03","S","%s"' + ",1" * 19 + "]"

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("rows/**/*.parquet")}

    # made-up pages of one day, some fetched again with other contents
    for at, (page, secids) in enumerate([(0, "ABC"), (1, "DE"), (0, "AB"), (2, "F"), (1, ""), (3, "G"), (2, "H"), (3, "GI")]):
        body = '{"history":{"columns":[],"data":[%s]}}' % ",".join(row % s for s in secids)
        before = files()
        store.apply(spark.createDataFrame(
            [(f"history_20240103_000{page}00.json", datetime(2024, 1, 4, at), len(body), body)],
            "file_name string, fetched_at timestamp, size_bytes bigint, body string"))
        new = {p for p, t in files().items() if before.get(p) != t}
        if at != 4:  # the fifth segment is followed by compaction
            assert spark.read.parquet(*map(str, new)).count() == len(secids)
            assert before.items() <= files().items()
    assert sorted(r.secid for r in store.rows().collect()) == ["A", "B", "G", "H", "I"]
    assert store.registry().count() == 4 and store.audit().first().n_rows == 5
    assert len(list(Path(f"{scratch}/files").glob("side=*"))) == 2


def test_board_and_turnover_streams(spark, small, scratch):
    a1, r1, c1 = f"{scratch}/b/in", f"{scratch}/b/t", f"{scratch}/b/c"
    _stage(spark, (small, "board_pages"), "fetched_at", 3, a1, lambda: sf.start_board_stream(spark, a1, r1, c1))
    snap = sf.BoardSnapshotStore(spark, r1).snapshot()
    want = feeds.load_board_snapshot(spark, small)
    assert Counter(map(tuple, snap.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))

    a2, r2, c2 = f"{scratch}/m/in", f"{scratch}/m/t", f"{scratch}/m/c"
    _stage(spark, (small, "market_pages"), "fetched_at", 3, a2, lambda: sf.start_turnover_stream(spark, a2, r2, c2))
    got = sf.TurnoverStore(spark, r2).turnover()
    want = market.daily_market_turnover(spark, small)
    assert same_rows(Counter(map(tuple, got.collect())), Counter(map(tuple, want.collect())))


def test_transaction_streams(spark, small, scratch):
    src = read_table(spark, small, "bank_transactions")
    rows = src.collect()

    a, out, c = f"{scratch}/d/in", f"{scratch}/d/out", f"{scratch}/d/c"
    _stage(spark, (small, "bank_transactions"), "received_at", 3, a,
           lambda: st.start_transaction_dedup(spark, a, out, c))
    got = st.deduplicated(spark, out)
    first = {}
    for r in rows:
        if r.transaction_id not in first or r.received_at < first[r.transaction_id].received_at:
            first[r.transaction_id] = r
    assert got.count() == len(first)
    assert {(r.transaction_id, r.received_at) for r in got.collect()} == \
        {(k, v.received_at) for k, v in first.items()}

    a, root, c = f"{scratch}/u/in", f"{scratch}/u/t", f"{scratch}/u/c"
    _stage(spark, (small, "bank_transactions"), "received_at", 3, a,
           lambda: st.start_fact_upsert(spark, a, root, c))
    got = st.TransactionFactStore(spark, root).fact()
    want = warehouse.load_fact_transactions(spark, small)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))

    a, root, c = f"{scratch}/x/in", f"{scratch}/x/t", f"{scratch}/x/c"
    _stage(spark, (small, "bank_transactions"), "received_at", 3, a,
           lambda: st.start_daily_transaction_totals(spark, a, root, c))
    on_time = {}
    for r in rows:
        if (r.received_at - r.booked_at).total_seconds() <= 48 * 3600:
            if r.transaction_id not in on_time or r.received_at > on_time[r.transaction_id].received_at:
                on_time[r.transaction_id] = r
    sums = {}
    for r in on_time.values():
        k = (r.booked_at.date(), r.currency_id)
        n, s = sums.get(k, (0, None))
        sums[k] = (n + 1, s if r.amount is None else (s or 0) + r.amount)
    want = Counter((k[0], k[1], n, s) for k, (n, s) in sums.items())
    assert same_rows(Counter(map(tuple, st.DailyTotalsStore(spark, root).totals().collect())), want)
    late = spark.read.parquet(f"{root}/late").count()
    assert late == sum((r.received_at - r.booked_at).total_seconds() > 48 * 3600 for r in rows)


def test_fact_batch_rewrites_only_its_days(spark, scratch):
    """A correction moves its row between days, an untouched day keeps its
    files, and a replay or a refused version never leaves two rows."""
    store = st.TransactionFactStore(spark, scratch)
    names = [c for c in st.FACT.names if c != "transaction_id"]

    def version(key, day, amount, hour=0):
        # a made-up transaction for the test
        return (key, datetime(2024, 1, day), datetime(2024, 1, day, hour), 20240100 + day, 1, 1, 1, amount, 1, 1, 1, 1,
                None, None)

    def files():
        return {str(f.relative_to(scratch)) for f in Path(store.fact_path).glob("day=*/*.parquet")}

    def apply(versions, batch):
        store.apply(st.latest_versions(spark.createDataFrame(versions, st.TRANSACTION_SCHEMA), names), batch)
        return sorted((int(r.transaction_id), r.date_id, r.amount) for r in store.fact().collect())

    first = [version(1, 2, 5.0), version(2, 3, 6.0)]
    assert apply(first, 0) == [(1, 20240102, 5.0), (2, 20240103, 6.0)]
    untouched = {f for f in files() if "day=2024-01-03" in f}
    moved = [first[0], version(1, 4, 7.0)]
    assert apply(moved, 1) == apply(moved, 1) == [(1, 20240104, 7.0), (2, 20240103, 6.0)]
    assert untouched and untouched <= files()
    assert apply([*moved, version(1, 4, None, hour=5)], 2) == [(2, 20240103, 6.0)]
    assert [r.failed_columns for r in spark.read.parquet(store.quarantine_path).collect()] == [["amount"]]


def test_transaction_streams_stay_in_the_jvm(spark, small, scratch, capsys):
    read_table(spark, small, "bank_transactions").write.parquet(f"{scratch}/in")
    query = st.start_fact_upsert(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_file_entries_leave_documents_where_they_are(spark, scratch):
    """One task writes a batch's file entries, but the documents behind them are read by tasks of their own."""
    store = sf.DocumentStore(spark, sf.FEEDS["history"], f"{scratch}/table")
    files = spark.range(0, 4, 1, 4).selectExpr(
        "concat('history_2024010', id + 1, '_000000.json') AS file_name", "timestamp'2024-01-09' AS fetched_at",
        "cast(spark_partition_id() AS bigint) AS size_bytes", "'ok' AS status", "0L AS n_rows", "date'2024-01-01' AS load_date")
    store._write(1, files.select("load_date"), files, "append")
    stored = spark.read.parquet(f"{scratch}/table/files")
    assert sorted(r.size_bytes for r in stored.collect()) == [0, 1, 2, 3] and len(stored.inputFiles()) == 1
