"""The masked copy of the warehouse and the profile of its columns."""

import hashlib
import hmac

import pandas as pd
from pyspark.sql import functions as F

from marketlake.functions.keyed_hash import hmac_sha256
from marketlake.plans import banking, masking, profile, warehouse


def test_keyed_hash(spark):
    texts = ["", "customer_id:1", "ключ", "x" * 300]
    for key in (b"k", b"long" * 40):  # made-up keys
        got = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select(hmac_sha256(F.col("t"), key)).collect()
        assert [r[0] for r in got] == [hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts] + [None]


def test_masked_warehouse(spark, small, scratch):
    got = masking.masked_warehouse(spark, small, "made-up key", "masked_test", scratch).toPandas().set_index("masked_id")
    customers = warehouse.load_table(spark, small, "dim_customer").toPandas().set_index("customer_id")
    mask = lambda i: hmac.new(b"made-up key", f"customer_id:{i}".encode(), hashlib.sha256).hexdigest()
    want = banking.customer_360(spark, small).toPandas()
    assert len(got) == len(want) and got.index.is_unique
    for r in want.itertuples():
        mine = got.loc[mask(r.customer_id)]
        assert (mine.n_accounts, mine.n_transactions, mine.n_payments) == (r.n_accounts, r.n_transactions, r.n_payments)
        assert (mine.birth_year, mine.customer_group) == (customers.birth_date[r.customer_id].year, customers.customer_group[r.customer_id])
    for name, spec in warehouse.TABLES.items():
        copy = spark.table(f"masked_test.{name}")
        assert copy.columns == [c for c in spec.names if c not in masking.LEFT_OUT]
        assert name == "dim_date" or copy.count() == warehouse.load_table(spark, small, name).count()
    assert {(r.m, r.d) for r in spark.table("masked_test.dim_customer").select(
        F.month("birth_date").alias("m"), F.day("birth_date").alias("d")).distinct().collect()} == {(1, 1)}


def test_column_profile(spark, odd):
    got = profile.warehouse_column_profile(spark, odd).toPandas().set_index(["table_name", "column_name"])
    assert len(got) == sum(len(s.columns) for s in warehouse.TABLES.values()) == 75
    for name in warehouse.LOADED_TABLES:
        df = warehouse.load_table(spark, odd, name).toPandas()
        for column in df:
            values, r = df[column].dropna(), got.loc[name, column]
            top = values.value_counts().max() if len(values) else 0
            assert (r.n_rows, r.n_nulls, r.n_distinct, r.top_count) == (len(df), df[column].isna().sum(), values.nunique(), top), (name, column)
            is_text = values.map(lambda v: isinstance(v, str) or hasattr(v, "year")).all()
            low, high = (r.min_text, r.max_text) if is_text else (r.min_number, r.max_number)
            if len(values):
                assert (low, high) == ((str(values.min()), str(values.max())) if is_text else (float(values.min()), float(values.max())))
                assert pd.isna(r.min_number if is_text else r.min_text)
    rows = profile.column_profile({"t": spark.createDataFrame([], "a int, b string")})
    assert "SortAggregate(key=[table_name" not in rows._jdf.queryExecution().toString(), "the counts must not be sorted in memory"
    empty = rows.collect()
    assert sorted(tuple(r) for r in empty) == [("t", c, 0, 0, 0, 0, None, None, None, None) for c in "ab"]
