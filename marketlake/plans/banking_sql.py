"""DuckDB SQL stating what the banking analytics return, over the source
extracts registered as views under their own names. Tests run it beside
the Spark queries and compare results."""

from __future__ import annotations

from marketlake.plans.warehouse_sql import with_accepted

# A yyyyMMdd number read as a date; NULL when it is not a real day.
_DAY = ("(CASE WHEN date_id BETWEEN 10000101 AND 99991231 "
        "THEN CAST(TRY_STRPTIME(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) END)")

_TXN = with_accepted("fact_transactions") + f"""
, t AS (SELECT *, {_DAY} AS d FROM fact_transactions)
"""

DAILY_TRANSACTION_TOTALS_SQL = _TXN + """
SELECT d AS date, currency_id, channel_id, count(*) AS n_transactions, sum(amount) AS total_amount
FROM t WHERE d IS NOT NULL GROUP BY 1, 2, 3"""

REGION_MONTHLY_TURNOVER_SQL = with_accepted("fact_transactions", "dim_branch", "dim_region") + f"""
, t AS (SELECT *, {_DAY} AS d FROM fact_transactions)
SELECT CAST(date_trunc('month', t.d) AS DATE) AS month, r.region_id, t.currency_id,
       max(r.region_name) AS region_name, count(*) AS n_transactions, sum(t.amount) AS total_amount
FROM t LEFT JOIN dim_branch b ON t.branch_id = b.branch_id
       LEFT JOIN dim_region r ON b.region_id = r.region_id
WHERE t.d IS NOT NULL GROUP BY 1, 2, 3"""

_PAY = f", p AS (SELECT *, {_DAY} AS d FROM fact_payments)\n"

CUSTOMER_MONTHLY_PAYMENTS_SQL = with_accepted("fact_payments", "dim_account") + _PAY + """
SELECT a.customer_id, CAST(date_trunc('month', p.d) AS DATE) AS month, p.currency_id,
       count(*) AS n_payments, sum(p.amount) AS total_amount
FROM p JOIN dim_account a ON p.account_id = a.account_id
WHERE p.d IS NOT NULL GROUP BY 1, 2, 3"""

MERCHANT_CATEGORY_MONTHLY_SPEND_SQL = with_accepted("fact_payments", "dim_merchant") + _PAY + """
SELECT CAST(date_trunc('month', p.d) AS DATE) AS month, m.merchant_category, p.currency_id,
       count(*) AS n_payments, count(DISTINCT p.merchant_id) AS n_merchants, sum(p.amount) AS total_amount
FROM p LEFT JOIN dim_merchant m ON p.merchant_id = m.merchant_id
WHERE p.d IS NOT NULL GROUP BY 1, 2, 3"""

TOP_MERCHANTS_MONTHLY_SQL = with_accepted("fact_payments", "dim_merchant") + _PAY + """
, c AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, merchant_id, count(*) AS n_payments
        FROM p WHERE d IS NOT NULL GROUP BY 1, 2)
, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_payments DESC, merchant_id)
        AS INTEGER) AS rank FROM c)
SELECT r.month, r.rank, r.merchant_id, m.merchant_name, r.n_payments
FROM r LEFT JOIN dim_merchant m ON r.merchant_id = m.merchant_id WHERE r.rank <= 10"""

_EOD = """
, ok AS (SELECT * FROM bank_balances WHERE balance_id IN (SELECT balance_id FROM fact_balances))
, eod AS (SELECT account_id, date_id, balance_amount, currency_id, n_snapshots FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, date_id ORDER BY snapshot_at DESC, balance_id DESC) AS rn,
           count(*) OVER (PARTITION BY account_id, date_id) AS n_snapshots FROM ok) WHERE rn = 1)
"""

ACCOUNT_BALANCE_END_OF_DAY_SQL = with_accepted("fact_balances") + _EOD + "SELECT * FROM eod"

ACCOUNT_BALANCE_DAILY_FILLED_SQL = with_accepted("fact_balances") + _EOD + f"""
, e AS (SELECT account_id, {_DAY} AS d, balance_amount, currency_id FROM eod)
, e2 AS (SELECT * FROM e WHERE d IS NOT NULL AND d <= DATE '2024-12-31')
, spine AS (SELECT account_id, CAST(unnest(generate_series(min(d), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
            FROM e2 GROUP BY account_id)
SELECT s.account_id, s.day, e2.balance_amount, e2.currency_id, (e2.d = s.day) AS is_observed
FROM spine s ASOF LEFT JOIN e2 ON s.account_id = e2.account_id AND s.day >= e2.d"""

MONTHLY_FEES_BY_TYPE_SQL = with_accepted("fact_fees") + f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, fee_type, count(*) AS n_fees, sum(fee_amount) AS total_fee
FROM (SELECT {_DAY} AS d, lower(trim(fee_type)) AS fee_type, fee_amount FROM fact_fees)
WHERE d IS NOT NULL GROUP BY 1, 2"""

CLOSED_ACCOUNT_ACTIVITY_SQL = with_accepted("fact_transactions", "dim_account") + f"""
, t AS (SELECT *, {_DAY} AS d FROM fact_transactions)
SELECT t.transaction_id, t.account_id, t.d AS date, a.close_date,
       CAST(t.d - a.close_date AS INTEGER) AS days_after_close, t.amount
FROM t JOIN dim_account a ON t.account_id = a.account_id
WHERE t.d IS NOT NULL AND a.close_date IS NOT NULL AND a.close_date < t.d"""

ROLLING_30_DAY_ACCOUNT_SPEND_SQL = with_accepted("fact_payments") + _PAY + """
, daily AS (SELECT account_id, currency_id, d, count(*) AS n, sum(amount) AS s FROM p
            WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.account_id, a.currency_id, a.d AS date, CAST(sum(b.n) AS BIGINT) AS n_payments_30d, sum(b.s) AS amount_30d
FROM daily a JOIN daily b ON a.account_id = b.account_id AND a.currency_id = b.currency_id
     AND b.d BETWEEN a.d - 29 AND a.d
GROUP BY 1, 2, 3"""

ACCOUNT_DAILY_ACTIVITY_SQL = _TXN + """
SELECT account_id, d AS date, currency_id, count(*) AS n_transactions, sum(amount) AS total_amount,
       max(amount) AS max_amount, count(DISTINCT merchant_id) AS n_merchants
FROM t WHERE d IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_AGE_BAND_SPEND_SQL = with_accepted("fact_payments", "dim_account", "dim_customer") + _PAY + """
, j AS (SELECT p.*, c.customer_id, c.birth_date,
               year(p.d) - year(c.birth_date)
               - CASE WHEN month(p.d) < month(c.birth_date)
                        OR (month(p.d) = month(c.birth_date) AND day(p.d) < day(c.birth_date)) THEN 1 ELSE 0 END AS age
        FROM p JOIN dim_account a ON p.account_id = a.account_id
               JOIN dim_customer c ON a.customer_id = c.customer_id
        WHERE p.d IS NOT NULL)
SELECT CAST(date_trunc('month', d) AS DATE) AS month,
       CASE WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
            WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' ELSE '65_plus' END AS age_band,
       currency_id, count(DISTINCT customer_id) AS n_customers, count(*) AS n_payments, sum(amount) AS total_amount
FROM j GROUP BY 1, 2, 3"""

EMPLOYEE_MONTHLY_ACTIVITY_SQL = with_accepted("fact_transactions", "dim_employee") + f"""
, t AS (SELECT *, {_DAY} AS d FROM fact_transactions)
SELECT t.employee_id, CAST(date_trunc('month', t.d) AS DATE) AS month, count(*) AS n_transactions,
       count(DISTINCT t.customer_id) AS n_customers,
       CAST(sum(CASE WHEN e.employee_id IS NULL THEN NULL WHEN t.branch_id <> e.branch_id THEN 1 ELSE 0 END) AS BIGINT)
         AS n_other_branch
FROM t LEFT JOIN dim_employee e ON t.employee_id = e.employee_id
WHERE t.d IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_360_SQL = with_accepted("dim_customer", "dim_account", "fact_transactions", "fact_payments",
                                 "fact_balances") + _EOD + """
, lb AS (SELECT account_id, balance_amount FROM (SELECT *, row_number() OVER (
           PARTITION BY account_id ORDER BY date_id DESC) AS rn FROM eod) WHERE rn = 1)
, pa AS (SELECT account_id, count(*) AS np, sum(amount) AS sp FROM fact_payments GROUP BY 1)
, acc AS (SELECT a.customer_id, count(*) AS n_accounts, sum(CASE WHEN a.status = 'open' THEN 1 ELSE 0 END) AS n_open,
                 sum(lb.balance_amount) AS bal, sum(pa.np) AS np, sum(pa.sp) AS sp
          FROM dim_account a LEFT JOIN lb ON a.account_id = lb.account_id
               LEFT JOIN pa ON a.account_id = pa.account_id GROUP BY 1)
, tx AS (SELECT customer_id, count(*) AS n FROM fact_transactions GROUP BY 1)
SELECT c.customer_id, CAST(coalesce(acc.n_accounts, 0) AS BIGINT) AS n_accounts,
       CAST(coalesce(acc.n_open, 0) AS BIGINT) AS n_open_accounts, acc.bal AS latest_balance_total,
       CAST(coalesce(tx.n, 0) AS BIGINT) AS n_transactions, CAST(coalesce(acc.np, 0) AS BIGINT) AS n_payments,
       acc.sp AS payments_total
FROM dim_customer c LEFT JOIN acc ON c.customer_id = acc.customer_id LEFT JOIN tx ON c.customer_id = tx.customer_id"""

LATE_TRANSACTION_REPORT_SQL = """
WITH x AS (SELECT CAST(booked_at AS DATE) AS day, epoch_us(received_at) - epoch_us(booked_at) AS us
           FROM bank_transactions)
SELECT day, CASE WHEN us < 3600000000 THEN 'under_1h' WHEN us < 86400000000 THEN '1h_24h'
                 WHEN us < 259200000000 THEN '1d_3d' ELSE 'over_3d' END AS band,
       count(*) AS n_rows, CAST(trunc(max(us) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM x GROUP BY 1, 2"""

DORMANT_ACCOUNTS_SQL = with_accepted("dim_account", "fact_transactions", "fact_payments") + f"""
, act AS (SELECT account_id, {_DAY} AS d FROM fact_transactions
          UNION ALL SELECT account_id, {_DAY} AS d FROM fact_payments)
, last AS (SELECT account_id, max(d) AS last_activity_date FROM act
           WHERE d IS NOT NULL AND d <= DATE '2024-12-31' GROUP BY 1)
SELECT a.account_id, a.customer_id, l.last_activity_date,
       CAST(DATE '2024-12-31' - l.last_activity_date AS INTEGER) AS days_inactive
FROM dim_account a LEFT JOIN last l ON a.account_id = l.account_id
WHERE a.status = 'open' AND (l.last_activity_date IS NULL OR l.last_activity_date <= DATE '2024-12-31' - 90)"""

TRANSACTION_TYPE_MONTHLY_MIX_SQL = with_accepted("fact_transactions", "dim_transaction_type") + f"""
, t AS (SELECT *, {_DAY} AS d FROM fact_transactions)
, g AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, transaction_type_id, currency_id,
               count(*) AS n_transactions, sum(amount) AS total_amount FROM t WHERE d IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.month, g.transaction_type_id, g.currency_id, tt.name AS type_name, g.n_transactions, g.total_amount,
       g.n_transactions / sum(g.n_transactions) OVER (PARTITION BY g.month, g.currency_id) AS share
FROM g LEFT JOIN dim_transaction_type tt ON g.transaction_type_id = tt.transaction_type_id"""

CUSTOMER_VERSION_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT ON (customer_id, updated_at) * FROM bank_customers
           WHERE customer_id BETWEEN 0 AND 4294967295)
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current,
       full_name, birth_date, gender, registration_dt, customer_group
FROM c"""

BANKING_SQL = {
    "daily_transaction_totals": DAILY_TRANSACTION_TOTALS_SQL,
    "region_monthly_turnover": REGION_MONTHLY_TURNOVER_SQL,
    "customer_monthly_payments": CUSTOMER_MONTHLY_PAYMENTS_SQL,
    "merchant_category_monthly_spend": MERCHANT_CATEGORY_MONTHLY_SPEND_SQL,
    "top_merchants_monthly": TOP_MERCHANTS_MONTHLY_SQL,
    "account_balance_end_of_day": ACCOUNT_BALANCE_END_OF_DAY_SQL,
    "account_balance_daily_filled": ACCOUNT_BALANCE_DAILY_FILLED_SQL,
    "monthly_fees_by_type": MONTHLY_FEES_BY_TYPE_SQL,
    "closed_account_activity": CLOSED_ACCOUNT_ACTIVITY_SQL,
    "rolling_30_day_account_spend": ROLLING_30_DAY_ACCOUNT_SPEND_SQL,
    "account_daily_activity": ACCOUNT_DAILY_ACTIVITY_SQL,
    "customer_age_band_spend": CUSTOMER_AGE_BAND_SPEND_SQL,
    "employee_monthly_activity": EMPLOYEE_MONTHLY_ACTIVITY_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "late_transaction_report": LATE_TRANSACTION_REPORT_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "transaction_type_monthly_mix": TRANSACTION_TYPE_MONTHLY_MIX_SQL,
    "customer_version_history": CUSTOMER_VERSION_HISTORY_SQL,
}
