"""Daily runs and backfills leave the same stored state."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from marketlake.plans import schedule


def _stored(spark, path):
    from pyspark.errors import AnalysisException
    try:
        return Counter(map(tuple, spark.read.parquet(path).collect()))
    except AnalysisException as exc:
        assert "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)
        return Counter()


@pytest.mark.parametrize("feed", ["history", "aggregates", "boards"])
def test_backfill_equals_daily_runs(spark, small, scratch, feed):
    first, last, start = date(2024, 1, 1), date(2024, 1, 20), date(2024, 1, 1)
    daily, once = f"{scratch}/daily", f"{scratch}/once"
    outs, d = [], first
    while d <= last:
        outs += schedule.run_day(spark, small, feed, d, daily, start).collect()
        d += timedelta(days=1)
    got = schedule.backfill(spark, small, feed, first, last, once, start).collect()
    assert sorted(map(tuple, outs)) == sorted(map(tuple, got))
    statuses = [r.status for r in sorted(got, key=lambda r: r.load_date)]
    assert statuses[0] != "blocked"
    if "blocked" in statuses:
        i = statuses.index("blocked")
        assert all(s == "blocked" for s in statuses[i:])
    if feed == "boards":
        assert _stored(spark, f"{daily}/boards/snapshot") == _stored(spark, f"{once}/boards/snapshot")
    else:
        assert _stored(spark, f"{daily}/{feed}/rows") == _stored(spark, f"{once}/{feed}/rows")
        assert _stored(spark, f"{daily}/{feed}/audit") == _stored(spark, f"{once}/{feed}/audit")
        before = _stored(spark, f"{once}/{feed}/rows")
        schedule.backfill(spark, small, feed, first, last, once, start).collect()
        assert _stored(spark, f"{once}/{feed}/rows") == before


def test_blocked_day_loads_nothing(spark, small, scratch):
    out = schedule.backfill(spark, small, "history", date(2024, 1, 1), date(2024, 12, 31), scratch,
                            date(2024, 1, 1)).collect()
    blocked = [r for r in out if r.status == "blocked"]
    assert all(r.n_rows == 0 for r in blocked)
    stored_days = {row[-1] for row in _stored(spark, f"{scratch}/history/rows")}
    assert not stored_days & {r.load_date for r in blocked}


def _day(body: str, day: date, feed: str = "history") -> tuple:
    return f"{feed}_{day:%Y%m%d}_000000.json", datetime(2024, 2, 1), len(body), body


@pytest.fixture()
def made_pages(spark, scratch):
    """Made-up history pages: three days fine, the second of them only after a refetch."""
    row = ", ".join(['"x"'] * 23)
    good = '{"history": {"columns": [], "data": [[%s]]}}' % row
    path = f"{scratch}/tables"

    def write(second: str) -> str:
        days = [_day(good, date(2024, 1, 1)), _day(second, date(2024, 1, 2)), _day(good, date(2024, 1, 3))]
        spark.createDataFrame(days, "file_name string, fetched_at timestamp, size_bytes bigint, body string"
                              ).write.mode("overwrite").parquet(f"{path}/quote_pages.parquet")
        return path
    return write, good


def test_every_requested_day_is_reported_and_early_ones_hold_nothing_back(spark, scratch, made_pages):
    write, _ = made_pages
    out = schedule.backfill(spark, write("<html>"), "history", date(2024, 1, 1), date(2024, 1, 3),
                            f"{scratch}/root", date(2024, 1, 3)).collect()
    assert sorted((r.load_date.day, r.status, r.n_rows) for r in out) == [(1, "ok", 1), (2, "corrupt", 0), (3, "ok", 1)]


def test_earlier_days_are_read_from_the_stored_audit(spark, scratch, made_pages):
    write, good = made_pages
    root, start = f"{scratch}/root", date(2024, 1, 1)
    run = lambda tables, day: schedule.run_day(spark, tables, "history", date(2024, 1, day), root, start).first().status
    broken = write("<html>")
    assert [run(broken, 1), run(broken, 2), run(broken, 3)] == ["ok", "corrupt", "blocked"]
    fixed = write(good)
    assert run(fixed, 3) == "blocked"  # the second day has not been loaded again yet
    assert [run(fixed, 2), run(fixed, 3)] == ["ok", "ok"]
    assert {d[-1].day for d in _stored(spark, f"{root}/history/rows")} == {1, 2, 3}
