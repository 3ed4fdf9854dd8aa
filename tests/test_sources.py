"""Documents read from JSON files on disk, in batch and as a stream."""

import os
from collections import Counter
from datetime import date

from marketlake.operators.documents import HISTORY, classify
from marketlake.plans import landing as landing_jobs
from marketlake.plans.feeds import quote_rows
from marketlake.sources.files import list_files, scan_documents
from marketlake.streaming import feeds as sf

ROW = ('["MAIN", "2024-01-03", "Sample", "S1", 12, 3030.50, 10.0, 9.5, 10.8, 10.2, 10.1, 10.2, 300, '
       '10.1, 10.1, null, 3030.5, 3030.5, null, 0, 3, "RUB", -0.4]')


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_scan_and_stream_json_files(spark, scratch):
    # made-up landed files: one pretty-printed over several lines, one corrupt, one empty
    landing = f"{scratch}/landing"
    _write(landing, "history_20240103_000000.json",
           '{"history": {\n  "columns": [],\n  "data": [\n    %s,\n    %s\n  ]\n}}\n' % (ROW, ROW))
    _write(landing, "history_20240104_000000.json", "<html>error</html>")
    _write(landing, "history_20240105_000000.json", "")
    docs = scan_documents(spark, landing)
    names = sorted(r.file_name for r in docs.collect())
    assert names == [f"history_2024010{d}_000000.json" for d in (3, 4, 5)]
    statuses = {r.file_name: r.status for r in classify(docs, HISTORY).collect()}
    assert list(map(statuses.get, names)) == ["ok", "corrupt", "missing"]
    batch = quote_rows(classify(docs, HISTORY)).drop("file_name", "row_pos")
    assert batch.count() == 2 and batch.first().value == "3030.5"

    q = sf.start_feed_stream(spark, "history", landing, f"{scratch}/table", f"{scratch}/ckpt",
                             archive=f"{scratch}/archive", raw_json=True)
    q.awaitTermination()
    q.stop()
    store = sf.DocumentStore(spark, HISTORY, f"{scratch}/table")
    assert Counter(map(tuple, store.rows().collect())) == Counter(map(tuple, batch.collect()))
    audit = {r.load_date.day: (r.status, r.n_docs) for r in store.audit().collect()}
    assert audit == {3: ("ok", 1), 4: ("corrupt", 1), 5: ("missing", 1)}


def test_loaded_files_are_released(spark, scratch):
    # made-up landed files of all feeds; the faulty ones must stay as they are
    landing, root = f"{scratch}/landing", f"{scratch}/tables"
    bodies = {"history_20240103_000000.json": '{"history": {"columns": [], "data": [%s]}}' % ROW,
              "history_20240103_000100.json": "", "history_20240104_000000.json": '{"history": {"data": []}}',
              "aggregates_20240103_000000.json": '{"aggregates": {"columns": [], "data": [[]]}}',
              "boards_20240103.json": '{"boards": {"columns": ["boardid"], "data": [["MAIN"]]}}',
              "boards_20240104.json": "<html>error</html>"}
    for name, body in bodies.items():
        _write(landing, name, body)
    release = lambda path: os.remove(path.removeprefix("file:"))
    got = {r.file_name: r for r in landing_jobs.load_landed_files(spark, landing, root, release).collect()}
    assert {n: (r.status, r.is_removed, r.size_bytes) for n, r in got.items()} == {
        n: (s, s in ("ok", "empty"), len(bodies[n])) for n, s in zip(bodies, (
            "ok", "missing", "empty", "bad_shape", "ok", "corrupt"))}
    kept = {n for n, r in got.items() if not r.is_removed}
    assert {n for n in os.listdir(landing) if n in bodies} == kept
    rows = sf.DocumentStore(spark, HISTORY, f"{root}/history").rows()
    assert rows.count() == 1 and sf.BoardSnapshotStore(spark, f"{root}/boards").snapshot().count() == 1
    again = landing_jobs.load_landed_files(spark, landing, root, release).collect()
    assert {r.file_name for r in again} == kept and not any(r.is_removed for r in again)
    assert sf.DocumentStore(spark, HISTORY, f"{root}/history").rows().count() == 1


def test_listing_asks_little_per_file(spark, scratch, monkeypatch):
    """A landing folder holds many files, so the driver must not look up each one's name, time and length."""
    gateway, calls = spark.sparkContext._gateway._gateway_client, []
    send = gateway.send_command

    def counted(command, *args, **kwargs):
        if not command.startswith("m\n"):  # objects released in the background, of any test
            calls.append(command)
        return send(command, *args, **kwargs)

    monkeypatch.setattr(gateway, "send_command", counted)
    used = {}
    for n in (10, 210):
        for i in range(n):
            _write(f"{scratch}/{n}", f"history 2024%_{i:06}.json", "" if i == 3 else "{}")
        calls.clear()
        files = {r.file_name: r.size_bytes for r in list_files(spark, f"{scratch}/{n}").collect()}
        used[n] = len(calls)
        assert files == {f"history 2024%_{i:06}.json": 0 if i == 3 else 2 for i in range(n)}
    assert used[210] - used[10] < 3 * 200
    assert [r.file_name for r in list_files(spark, f"{scratch}/10", empty=True).collect()] == ["history 2024%_000003.json"]
    assert list_files(spark, f"{scratch}/10", empty=False).count() == 9 and list_files(spark, f"{scratch}/none").isEmpty()


def test_fetch_then_land(spark, scratch):
    """Fetch on executors with a made-up fetcher, then land what came back."""
    from marketlake.plans.audit import land_documents
    from marketlake.sources.fetch import fetch_documents, fetched_as_landed
    requests = spark.createDataFrame(
        [("history", date(2024, 1, 3), "https://feeds.example.com/h?date=2024-01-03", "history_20240103_000000.json"),
         ("history", date(2024, 1, 4), "https://feeds.example.com/h?date=2024-01-04", "history_20240104_000000.json")],
        "feed string, load_date date, url string, file_name string")

    def fake_fetch(url):
        if url.endswith("01-04"):
            raise OSError("made-up outage for the test")
        return '{"history": {"columns": [], "data": []}}'

    fetched = fetch_documents(requests, fetch=fake_fetch, retries=2, delay_s=0.0, concurrency=2).collect()
    by_day = {r.load_date: r for r in fetched}
    assert by_day[date(2024, 1, 3)].attempts == 1 and by_day[date(2024, 1, 3)].error is None
    assert by_day[date(2024, 1, 4)].attempts == 3 and "outage" in by_day[date(2024, 1, 4)].error
    landed = land_documents(fetched_as_landed(spark.createDataFrame(fetched)), f"{scratch}/landed")
    assert [r.file_name for r in landed.collect()] == ["history_20240103_000000.json"]


def test_days_are_fetched_page_by_page(spark, scratch):
    """Pages follow until one is not full; a page that keeps failing keeps its whole day out."""
    # made-up answers of a paged endpoint: pages of two rows
    def fake_fetch(url):
        day, start = url.split("date=")[1].split("&start=")
        if day == "2024-01-05" and start == "2":
            raise OSError("made-up outage for the test")
        if day == "2024-01-06" and start == "2":
            return '{"history": {"data": [['
        left = {"2024-01-03": 5, "2024-01-04": 2}.get(day, 4) - int(start)
        return '{"history": {"columns": [], "data": [%s]}}' % ",".join([ROW] * min(left, 2))

    requests = spark.createDataFrame(
        [("history", date(2024, 1, d), f"https://feeds.example.com/h?date=2024-01-0{d}", f"history_2024010{d}_000000.json")
         for d in (3, 4, 5, 6)], "feed string, load_date date, url string, file_name string")
    days, failed = landing_jobs.land_all_pages(requests, f"{scratch}/landed", fake_fetch, page_rows=2, delay_s=0.0)
    assert sorted(map(tuple, days.collect())) == [
        (date(2024, 1, 3), 3, 5, 1, "history_20240103_000004.json"),
        (date(2024, 1, 4), 2, 2, 1, "history_20240104_000002.json")]
    assert sorted((r.load_date.day, r.file_name) for r in failed.collect()) == [
        (5, "history_20240105_000002.json"), (6, "history_20240106_000002.json")]
