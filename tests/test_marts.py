"""Reporting tables against pandas versions over the small tables."""

from datetime import date, timedelta

import numpy as np
import pandas as pd

from marketlake.operators import joins
from marketlake.operators.documents import HISTORY, classify
from marketlake.plans import banking, feeds, market, marts, securities, warehouse
from marketlake.session import read_table


def test_transaction_mart(spark, small):
    mart = marts.transaction_mart(spark, small).toPandas()
    facts = warehouse.load_fact_transactions(spark, small).toPandas()
    assert sorted(mart.transaction_id) == sorted(facts.transaction_id)
    fees = warehouse.load_fact_fees(spark, small).toPandas()
    known = fees[fees.transaction_id.isin(set(facts.transaction_id))]
    assert np.isclose(mart.total_fee.sum(), known.fee_amount.sum())
    merchants = warehouse.load_dim_merchant(spark, small).toPandas().set_index("merchant_id").merchant_name
    want = facts.set_index("transaction_id").merchant_id.map(merchants)
    got = mart.set_index("transaction_id").merchant_name
    assert got.fillna("").sort_index().equals(want.fillna("").sort_index().rename("merchant_name"))
    booked = read_table(spark, small, "bank_transactions").toPandas().sort_values("received_at").groupby("transaction_id").booked_at.last()
    booked.index = booked.index.map(int)
    held = banking.customer_version_history(spark, small).toPandas().groupby("customer_id")
    groups = mart.set_index(mart.transaction_id.map(int)).customer_group
    for t in facts.itertuples():
        at, group = booked[int(t.transaction_id)], None
        if t.customer_id in held.groups:
            for v in held.get_group(t.customer_id).itertuples():
                if v.valid_from <= at and (pd.isna(v.valid_to) or at < v.valid_to):
                    group = v.customer_group
        assert (groups[int(t.transaction_id)] or None) == (group or None)
    assert spark.table("bank_warehouse.transaction_mart").count() == len(facts)


def test_as_of_join_spreads_a_busy_key(spark):
    """A third of the facts on one key gives the same rows, over many tasks."""
    facts = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 ELSE id % 50 END AS k", "timestamp_seconds(1704067200 + id * 1000) AS at")
    versions = spark.range(60).selectExpr("id % 20 AS k", "id div 20 AS n").selectExpr(
        "k", "timestamp_seconds(1704067200 + n * 9000000 - 500000) AS valid_from",
        "CASE WHEN n < 2 THEN timestamp_seconds(1704067200 + (n + 1) * 9000000 - 500000) END AS valid_to", "n AS version")
    plain, spread = (joins.as_of_join(facts, versions, "k", "at", hot=hot) for hot in ([], [7]))
    assert plain.count() == 30_000 and spread.columns == plain.columns == ["id", "k", "at", "version"]
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, plain.collect()))
    assert {r.version for r in plain.where("k = 7").select("version").distinct().collect()} == {0, 1, 2}


def test_alerts_of_high_equal_amounts(spark, monkeypatch):
    """Equal amounts have no deviation, however high they are."""
    rows = [(i, 1, 1, date(2024, 1, 1) + timedelta(i), 2_500_000.10) for i in range(40)]
    rows.append((40, 1, 1, date(2024, 2, 10), 2_500_000.12))
    facts = spark.createDataFrame(rows, "transaction_id long, account_id long, currency_id long, date date, amount double")
    monkeypatch.setattr(marts, "transactions", lambda *_: facts)
    alert = marts.unusual_transaction_alerts(spark, "").collect()
    assert [r.transaction_id for r in alert] == [40] and abs(alert[0].limit_amount - 2_500_000.10) < 1e-6


def test_month_close(spark, small):
    got = marts.month_close_restatement(spark, small).toPandas()
    now = banking.daily_transaction_totals(spark, small).toPandas()
    now["month"] = pd.to_datetime(now.date).dt.to_period("M").dt.to_timestamp().dt.date
    want = now.groupby(["month", "currency_id"]).n_transactions.sum()
    assert got[got.n_now > 0].set_index(["month", "currency_id"]).n_now.sort_index().to_dict() == want.to_dict()
    assert (got.n_now == got.n_at_close + got.n_added - got.n_removed).all() and got.n_added.sum() > 0


def test_alerts(spark, medium):
    got = marts.unusual_transaction_alerts(spark, medium, deviations=2.0).toPandas().set_index("transaction_id")
    facts = banking.transactions(spark, medium).toPandas()
    facts["date"] = pd.to_datetime(facts.date)
    want = {}
    for _, g in facts.groupby(["account_id", "currency_id"]):
        if len(g) > 10:
            days, amounts = g.date.to_numpy(), g.amount.to_numpy()
            for t, day, amount in zip(g.transaction_id, days, amounts):
                base = amounts[(days < day) & (days >= day - np.timedelta64(90, "D"))]
                if len(base) >= 10 and amount >= base.mean() + 2 * base.std(ddof=1) + 0.01:
                    want[t] = len(base)
    assert want and got.n_baseline.to_dict() == want


def test_balances_by_month(spark, small):
    daily = banking.account_balance_daily_filled(spark, small).toPandas()
    daily["month"] = pd.to_datetime(daily.day).dt.to_period("M").dt.to_timestamp().dt.date
    want = daily.groupby(["account_id", "month", "currency_id"]).balance_amount.agg(["count", "min", "mean"])
    got = marts.account_balance_monthly_summary(spark, small).toPandas().set_index(
        ["account_id", "month", "currency_id"]).loc[want.index]
    assert np.allclose(got[["n_days", "min_balance", "avg_balance"]].to_numpy(float), want.to_numpy(float))


def test_segments(spark, medium, scratch):
    got = marts.customer_segments(spark, medium, path=scratch).toPandas()
    measures = banking.customer_360(spark, medium).toPandas().merge(got, on="customer_id")
    want = measures.fillna({"payments_total": 0}).groupby("segment").payments_total.mean()
    means = spark.read.parquet(scratch).toPandas().set_index("segment")
    assert np.allclose(means.payments_total.sort_index(), want) and means.n_customers.sum() == len(got)
    assert sorted(got.segment.unique()) == [1, 2, 3, 4, 5] and got.customer_id.is_unique


def test_securities(spark, small):
    quotes = market.typed_quote_history(spark, small).toPandas()
    quotes["day"] = pd.to_datetime(quotes.tradedate)
    master = securities.security_master(spark, small).toPandas().set_index("secid")
    assert master.n_boards.to_dict() == quotes.groupby("secid").boardid.nunique().to_dict()
    traded = quotes[quotes.numtrades > 0].groupby("secid").day.nunique()
    assert master.n_days_traded.to_dict() == traded.reindex(master.index, fill_value=0).to_dict()

    bars = securities.security_weekly_bars(spark, small).toPandas()
    priced = quotes.dropna(subset=["open", "high", "low", "close"]).sort_values("day")
    priced["week"] = (priced.day - pd.to_timedelta(priced.day.dt.weekday, unit="D")).dt.date
    want = priced.groupby(["boardid", "secid", "week"]).agg({"open": "first", "high": "max", "low": "min", "close": "last"})
    assert np.allclose(bars.set_index(["boardid", "secid", "week"]).loc[want.index, want.columns], want)

    quotes["month"] = quotes.day.dt.to_period("M").dt.to_timestamp().dt.date
    days = quotes[quotes.numtrades > 0].groupby("month").day.unique()
    ranking = securities.security_liquidity_ranking(spark, small).toPandas()
    for r in ranking.sample(min(80, len(ranking)), random_state=1).itertuples():
        own = quotes[quotes.secid == r.secid].groupby("day").value.sum().reindex(days[r.month], fill_value=0)
        assert np.isclose(own.median(), r.median_value)
    assert (ranking.groupby("month")["rank"].max() == ranking.groupby("month").size()).all()


def test_securities_whose_quotes_stopped(spark, small):
    got = securities.security_delisting_report(spark, small, quiet_days=14).toPandas().set_index("secid")
    rows = pd.concat([feeds.quote_rows(classify(read_table(spark, small, t), HISTORY)).toPandas().assign(rank=i)
                      for i, t in enumerate(("growth_pages", "quote_pages"))])
    rows["day"] = pd.to_datetime(rows.tradedate, format="%Y-%m-%d", errors="coerce")
    rows = rows.dropna(subset=["day", "boardid", "secid"]).sort_values(["load_date", "file_name", "rank", "row_pos"])
    rows = rows.groupby(["boardid", "secid", "day"]).tail(1).copy()
    for c in ("numtrades", "close"):
        rows[c] = pd.to_numeric(rows[c], errors="coerce")
    last = rows.groupby("secid").day.max()
    stopped = last[(rows.day.max() - last).dt.days > 14]
    assert set(got.index) == set(stopped.index) and len(got)
    for secid, mine in rows[rows.secid.isin(stopped.index)].groupby("secid"):
        r, traded = got.loc[secid], mine[mine.numtrades > 0]
        assert pd.Timestamp(r.last_quoted) == stopped[secid] and r.n_days_quoted == mine.day.nunique()
        assert (pd.isna(r.last_traded) if traded.empty else pd.Timestamp(r.last_traded) == traded.day.max())
        priced = mine.dropna(subset="close").assign(n=lambda d: -d.numtrades.fillna(0)).sort_values(
            ["day", "n", "boardid"], ascending=[False, True, True])
        assert (pd.isna(r.last_price) if priced.empty else (r.last_price, r.last_board) == (priced.close.iloc[0], priced.boardid.iloc[0]))
