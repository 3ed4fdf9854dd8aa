"""Market analytics compared with plain-Python and pandas versions."""

import math
import os
from collections import Counter, defaultdict
from datetime import date

import pandas as pd
import pytest

import brute
from compare import same_rows
from marketlake.plans import boards, market


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def quotes(tables):
    return brute.current_quotes(os.path.join(tables, "quote_pages.parquet"))


def test_quote_upsert(spark, tables, quotes):
    df = market.quote_history_upsert(spark, tables)
    assert df.columns == market.UPSERT_QUOTE_COLUMNS
    want = Counter(tuple(row[c] if c != "tradedate" else k[2] for c in market.UPSERT_QUOTE_COLUMNS)
                   for k, row in quotes.items())
    assert Counter(tuple(r) for r in df.collect()) == want


def _numeric(quotes):
    return pd.DataFrame([{"boardid": k[0], "secid": k[1], "tradedate": k[2],
                          "close": brute.number(r["close"]), "value": brute.number(r["value"]),
                          "volume": brute.number(r["volume"])} for k, r in quotes.items()])


def test_returns_and_moving_average(spark, tables, quotes):
    pdf = _numeric(quotes)
    pdf = pdf[pdf.close.notna()].sort_values(["boardid", "secid", "tradedate"])
    g = pdf.groupby(["boardid", "secid"])
    pdf["prev_close"] = g.close.shift(1)
    pdf["ret"] = [c / p - 1 if (p == p and p is not None and p != 0) else None
                  for c, p in zip(pdf.close, pdf.prev_close)]
    pdf["avg_close"] = g.close.transform(lambda s: s.rolling(20, min_periods=1).mean())
    pdf["n_points"] = g.close.transform(lambda s: s.rolling(20, min_periods=1).count()).astype(int)

    def rows(frame, cols):
        return Counter(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in t)
                       for t in frame[cols].itertuples(index=False, name=None))
    got = Counter(tuple(r) for r in market.security_daily_returns(spark, tables).collect())
    assert same_rows(got, rows(pdf, ["boardid", "secid", "tradedate", "close", "prev_close", "ret"]))
    got = Counter(tuple(r) for r in market.security_moving_average(spark, tables).collect())
    assert same_rows(got, rows(pdf, ["boardid", "secid", "tradedate", "avg_close", "n_points"]))


def test_vwap_and_top(spark, tables, quotes):
    pdf = _numeric(quotes)
    traded = pdf[pdf.value.notna() & (pdf.volume > 0)].copy()
    traded["month"] = traded.tradedate.map(lambda d: d.replace(day=1))
    agg = traded.groupby(["boardid", "secid", "month"]).agg(total_value=("value", "sum"),
                                                            total_volume=("volume", "sum")).reset_index()
    want = Counter((r.boardid, r.secid, r.month, r.total_value, int(r.total_volume),
                    r.total_value / r.total_volume) for r in agg.itertuples())
    got = Counter(tuple(r) for r in market.security_monthly_vwap(spark, tables).collect())
    assert same_rows(got, want)

    valued = pdf[pdf.value.notna()].sort_values(["tradedate", "value", "boardid", "secid"],
                                                ascending=[True, False, True, True])
    valued["rank"] = valued.groupby("tradedate").cumcount() + 1
    top = valued[valued["rank"] <= 10]
    want = Counter((r.tradedate, r.rank, r.boardid, r.secid, r.value) for r in top.itertuples())
    assert Counter(tuple(r) for r in market.top_securities_by_value(spark, tables).collect()) == want


def test_aggregates_upsert_and_turnover(spark, tables):
    cur = brute.current_aggregates(os.path.join(tables, "market_pages.parquet"))
    df = market.market_aggregates_upsert(spark, tables)
    want = Counter(tuple(row[c] for c in market.UPSERT_AGGREGATE_COLUMNS) for row in cur.values())
    assert Counter(tuple(r) for r in df.collect()) == want
    sums = defaultdict(lambda: [None, None, None, set()])
    for row in cur.values():
        s = sums[(row["tradedate"], row["market_name"])]
        for i, c in enumerate(("value", "volume", "numtrades")):
            if row[c] is not None:
                s[i] = (s[i] or 0) + row[c]
        s[3].add(row["secid"])
    want = Counter((k[0], k[1], v[0], v[1], v[2], len(v[3])) for k, v in sums.items())
    assert same_rows(Counter(tuple(r) for r in market.daily_market_turnover(spark, tables).collect()), want)


def test_reconcile_presence(spark, tables):
    df = market.history_aggregates_reconcile(spark, tables)
    rows = df.collect()
    assert len({(r.secid, r.tradedate) for r in rows}) == len(rows)
    for r in rows:
        if r.presence == "both" and r.history_value is not None and r.aggregates_value is not None:
            assert math.isclose(r.diff, r.history_value - r.aggregates_value, rel_tol=1e-12, abs_tol=1e-9)
        if r.presence != "both":
            assert r.diff is None


def test_approximations_within_bounds(spark, tables):
    rows = brute.history_rows(os.path.join(tables, "quote_pages.parquet"))
    exact = defaultdict(set)
    for r in rows:
        td = brute._date(r[2])
        if td is not None and r[1] is not None and r[4] is not None:
            exact[(td, r[1])].add(r[4])
    got = {(r.tradedate, r.boardid): r.n_securities
           for r in market.approx_distinct_securities_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    cur = brute.current_aggregates(os.path.join(tables, "market_pages.parquet"))
    per_market = defaultdict(list)
    for row in cur.values():
        if row["value"] is not None:
            per_market[row["market_name"]].append(row["value"])
    for r in market.approx_value_quantiles_by_market(spark, tables).collect():
        vals = sorted(per_market[r.market_name])
        n = len(vals)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_board_history_replays_snapshots(spark, tables):
    """Expanding every version back to the valid snapshot days it covers
    gives back exactly the typed snapshots."""
    from marketlake.plans.feeds import board_rows, feed_documents, typed_board_rows
    from marketlake.operators.documents import BOARDS
    snaps = typed_board_rows(board_rows(feed_documents(spark, tables, BOARDS)))
    days = sorted({r.load_date for r in snaps.select("load_date").distinct().collect()})
    value_cols = [c for c in snaps.columns if c not in ("load_date", "boardid")]
    want = Counter((r.load_date, r.boardid, *[r[c] for c in value_cols]) for r in snaps.collect())
    got = Counter()
    versions = boards.board_snapshot_history(spark, tables).collect()
    for v in versions:
        for d in days:
            if d >= v.valid_from and (v.valid_to is None or d < v.valid_to):
                got[(d, v.boardid, *[v[c] for c in value_cols])] += 1
    assert got == want
    # consecutive versions of a board differ, or a gap separates them
    by_board = defaultdict(list)
    for v in versions:
        by_board[v.boardid].append(v)
    for vs in by_board.values():
        vs.sort(key=lambda v: v.valid_from)
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to is not None and a.valid_to <= b.valid_from


def test_board_changes_and_enrichment(spark, tables):
    from marketlake.plans.feeds import board_rows, feed_documents, typed_board_rows
    from marketlake.operators.documents import BOARDS
    snaps = typed_board_rows(board_rows(feed_documents(spark, tables, BOARDS))).collect()
    by_day = defaultdict(dict)
    for r in snaps:
        by_day[r.load_date][r.boardid] = tuple(r)[2:]
    days = sorted(by_day)
    want = set()
    for prev, cur in zip(days, days[1:]):
        a, b = by_day[prev], by_day[cur]
        want |= {(cur, k, "added") for k in b.keys() - a.keys()}
        want |= {(cur, k, "removed") for k in a.keys() - b.keys()}
        want |= {(cur, k, "changed") for k in a.keys() & b.keys() if a[k] != b[k]}
    got = {tuple(r) for r in boards.board_daily_changes(spark, tables).collect()}
    assert got == want

    import bisect
    titles = defaultdict(dict)
    for r in snaps:
        titles[r.load_date][r.boardid] = (r.title, r.board_group_id, r.market_id)
    quotes = market.numeric_quotes(market.current_quotes_all(spark, tables))
    versions = boards.board_snapshot_history(spark, tables)
    got = boards.enrich_with_versions(quotes, versions).collect()
    assert len(got) == quotes.count()
    for r in got:
        i = bisect.bisect_right(days, r.tradedate)
        want = titles[days[i - 1]].get(r.boardid, (None, None, None)) if i else (None, None, None)
        assert (r.title, r.board_group_id, r.market_id) == want


def test_enrichment_around_the_ends_of_the_board_record(spark):
    versions = spark.createDataFrame(
        [("A", date(2024, 1, 5), date(2024, 2, 1), "old", 1, 1), ("A", date(2024, 2, 1), None, "new", 1, 1),
         ("B", date(2024, 1, 5), date(2024, 2, 1), "gone", 1, 1), ("C", date(2024, 6, 1), None, "later", 1, 1)],
        "boardid string, valid_from date, valid_to date, title string, board_group_id int, market_id int")
    quotes = spark.createDataFrame(
        [(b, "S", d, 1.0) for b in "ABC" for d in (date(2024, 1, 4), date(2024, 1, 31), date(2024, 2, 1), date(2025, 1, 1))],
        "boardid string, secid string, tradedate date, value double")
    got = {(r.boardid, r.tradedate): r.title for r in boards.enrich_with_versions(quotes, versions).collect()}
    assert [got["A", d] for d in sorted({k[1] for k in got})] == [None, "old", "new", "new"]
    assert [got["B", d] for d in sorted({k[1] for k in got})] == [None, "gone", None, None]
    assert [got["C", d] for d in sorted({k[1] for k in got})] == [None, None, None, "later"]


def test_board_listing_durations(spark, tables):
    from marketlake.plans.feeds import board_rows, feed_documents, typed_board_rows
    from marketlake.operators.documents import BOARDS
    snaps = typed_board_rows(board_rows(feed_documents(spark, tables, BOARDS))).collect()
    days = sorted({r.load_date for r in snaps})
    listed = defaultdict(dict)
    for r in snaps:
        listed[r.boardid][r.load_date] = r
    got = {r.boardid: r for r in boards.board_listing_durations(spark, tables).collect()}
    assert set(got) == set(listed)
    for b, per_day in listed.items():
        g = got[b]
        assert (g.first_listed, g.last_listed, g.n_snapshots) == (min(per_day), max(per_day), len(per_day))
        # versions: runs over consecutive valid days with equal values
        n_versions, n_changes, prev_day, prev_row, prev_title = 0, 0, None, None, None
        for d in days:
            row = per_day.get(d)
            if row is None:
                prev_day = None
                continue
            values = tuple(row)[2:]
            if prev_day is None or prev_row != values:
                n_versions += 1
                if n_versions > 1:
                    n_changes += int(row.title != prev_title)
                prev_title = row.title
            prev_day, prev_row = d, values
        assert (g.n_versions, g.n_title_changes) == (n_versions, n_changes)


def test_stored_upserts_merge_in_any_split(spark, small, scratch):
    from marketlake.plans.feeds import load_market_aggregates_rows, load_quote_history_rows
    rows = load_quote_history_rows(spark, small)
    halves = rows.randomSplit([0.5, 0.5], seed=7)
    for part in (halves[1], halves[0], halves[1]):          # any order, and a rerun
        market.upsert_quotes(part, f"{scratch}/quotes")
    stored = spark.read.parquet(f"{scratch}/quotes").select(*market.UPSERT_QUOTE_COLUMNS)
    want = market.quote_history_upsert(spark, small)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, want.collect()))

    aggs = load_market_aggregates_rows(spark, small)
    for part in aggs.randomSplit([0.3, 0.7], seed=3) + [aggs]:
        market.upsert_aggregates(part, f"{scratch}/aggs")
    stored = spark.read.parquet(f"{scratch}/aggs").select(*market.UPSERT_AGGREGATE_COLUMNS)
    want = market.market_aggregates_upsert(spark, small)
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, want.collect()))


def test_quarantine_written_by_feed_and_day(spark, odd, scratch):
    from marketlake.plans import audit
    faulty = audit.faulty_documents(audit.classified_documents(spark, odd, keep_body=True))
    audit.write_quarantine(faulty, scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == faulty.count() > 0
    assert {"feed", "load_date", "body"} <= set(back.columns)
