"""Warehouse loads and banking analytics against their DuckDB statements."""

import pytest

import compare
from marketlake.plans import banking, banking_sql, warehouse, warehouse_sql

CASES = {**warehouse_sql.LOAD_SQL, **banking_sql.BANKING_SQL,
         "warehouse_rejects": warehouse_sql.WAREHOUSE_REJECTS_SQL}


@pytest.fixture(params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    fn = getattr(warehouse, name, None) or getattr(banking, name)
    ok, msg = compare.compare(fn(spark, tables), compare.duck(tables), CASES[name])
    assert ok, msg


def test_approximate_banking_queries(spark, medium):
    import math
    from collections import defaultdict
    con = compare.duck(medium)
    exact = {(r[0], r[1]): r[2] for r in con.sql(
        warehouse_sql.with_accepted("fact_payments") + """
        SELECT merchant_id, CAST(date_trunc('month', CAST(TRY_STRPTIME(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE)) AS DATE),
               count(DISTINCT account_id) FROM fact_payments GROUP BY 1, 2""").fetchall()}
    got = {(r.merchant_id, r.month): r.n_accounts
           for r in banking.approx_distinct_payers_per_merchant(spark, medium).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    amounts = defaultdict(list)
    for ch, cur, amt in con.sql(warehouse_sql.with_accepted("fact_payments") +
                                "SELECT channel_id, currency_id, amount FROM fact_payments").fetchall():
        amounts[(ch, cur)].append(amt)
    for r in banking.approx_payment_amount_quantiles(spark, medium).collect():
        vals = sorted(amounts[(r.channel_id, r.currency_id)])
        n = len(vals)
        assert r.n_payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
