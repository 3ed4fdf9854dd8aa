"""Account statements, and numbering rows of groups of any size, against pandas."""

from glob import glob

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlake.operators.numbering import number_rows
from marketlake.plans import banking, statements, warehouse


def test_a_large_group_is_numbered_over_many_tasks(spark, scratch):
    rows = spark.range(0, 20_000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 50).alias("g"),
        (F.xxhash64("id") % 100_000).alias("at"), "id")
    sizes = spark.createDataFrame([(7, "large"), (None, "none"), (99, "absent")], "g long, size string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_rows(rows, ["g"], ["at", "id"], "n", f"{scratch}/rows", sizes).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = rows.toPandas().sort_values(["at", "id"])
    want["n"] = want.groupby("g", dropna=False).cumcount() + 1
    assert got.columns.tolist() == ["g", "at", "id", "n", "size"] and len(got) == 20_000
    assert got.sort_values("id").n.tolist() == want.sort_values("id").n.tolist()
    assert set(got[got.g == 7]["size"]) == {"large"} and set(got[got.g.isna()]["size"]) == {"none"}
    files = [f for f in glob(f"{scratch}/rows/*.parquet") if (pd.read_parquet(f).g == 7).any()]
    assert len(files) >= 2
    assert number_rows(rows.limit(0), ["g"], ["at"], "n", f"{scratch}/none").count() == 0


def test_account_statements(spark, small, scratch):
    got = statements.account_statements(spark, small, scratch).toPandas()
    load = lambda t: warehouse.load_table(spark, small, t).toPandas()
    facts, fees, paid = load("fact_transactions"), load("fact_fees"), load("fact_payments")
    currency = facts.set_index("transaction_id").currency_id
    fees["currency_id"] = fees.transaction_id.map(currency)
    parts = [(facts, "transaction_id", "amount", 0), (fees, "fee_id", "fee_amount", 1), (paid, "payment_id", "amount", 2)]
    want = pd.concat([pd.DataFrame({
        "account_id": d.account_id, "date": pd.to_datetime(d.date_id.astype(str), format="%Y%m%d", errors="coerce"),
        "kind": kind, "entry_id": d[i].astype(object), "amount": d[a], "currency_id": d.currency_id.astype(float)}) for d, i, a, kind in parts])
    want = want.dropna(subset="date").sort_values(["account_id", "date", "kind", "entry_id", "amount", "currency_id"])
    want["month"] = want.date.dt.to_period("M").dt.start_time
    want["line_no"] = want.groupby(["account_id", "month"]).cumcount() + 1
    filled = banking.account_balance_daily_filled(spark, small).toPandas()
    balance = dict(zip(zip(filled.account_id, pd.to_datetime(filled.day)), filled.balance_amount))
    day = pd.Timedelta(days=1)
    want["opening"] = [balance.get((a, m - day), np.nan) for a, m in zip(want.account_id, want.month)]
    want["closing"] = [balance.get((a, m + pd.offsets.MonthEnd(1)), np.nan) for a, m in zip(want.account_id, want.month)]
    got["month"] = pd.to_datetime(got.month)
    got, want = (x.sort_values(["account_id", "month", "line_no"]).reset_index(drop=True) for x in (got, want))
    assert len(got) == len(want) > 1000
    assert got.entry_type.tolist() == [statements.ENTRY_TYPES[k] for k in want.kind]
    for a, b in (("account_id", "account_id"), ("line_no", "line_no"), ("entry_id", "entry_id")):
        assert got[a].tolist() == want[b].tolist(), a
    for a, b in (("amount", "amount"), ("currency_id", "currency_id"), ("opening_balance", "opening"), ("closing_balance", "closing")):
        assert np.allclose(got[a].astype(float), want[b].astype(float), equal_nan=True), a
    assert got.opening_balance.notna().any() and spark.table("bank_warehouse.account_statements").count() == len(got)
