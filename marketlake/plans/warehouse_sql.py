"""DuckDB SQL stating what each warehouse load returns, over the source
extracts registered as views under their own names. Tests run it beside the
Spark loads and compare results."""

from __future__ import annotations

from marketlake.plans.warehouse import TABLES

# Candidate rows of each table, before conforming: current versions,
# resends removed, reference codes selected by set.
CANDIDATES_SQL = {
    "dim_customer": """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM bank_customers) WHERE rn = 1""",
    "dim_account": """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY account_id ORDER BY updated_at DESC) AS rn FROM bank_accounts) WHERE rn = 1""",
    "dim_branch": "SELECT * FROM bank_branches",
    "dim_employee": "SELECT * FROM bank_staff",
    "dim_merchant": "SELECT * FROM bank_merchants",
    "dim_currency": """SELECT code_id AS currency_id, code AS currency_code, name AS currency_name
        FROM bank_codes WHERE code_set = 'currency'""",
    "dim_channel": "SELECT code_id AS channel_id, name AS channel_name FROM bank_codes WHERE code_set = 'channel'",
    "dim_region": "SELECT code_id AS region_id, name AS region_name FROM bank_codes WHERE code_set = 'region'",
    "dim_transaction_type": """SELECT code_id AS transaction_type_id, name, description
        FROM bank_codes WHERE code_set = 'txn_type'""",
    "dim_product": """SELECT code_id AS product_id, name AS product_name, code AS product_type,
        CAST(rate AS FLOAT) AS interest_rate FROM bank_codes WHERE code_set = 'product'""",
    "fact_transactions": """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC) AS rn FROM bank_transactions) WHERE rn = 1""",
    "fact_fees": """SELECT f.fee_id AS fee_id, transaction_id, date_id, account_id,
        f.fee_amount AS fee_amount, f.fee_type AS fee_type
        FROM (SELECT transaction_id, date_id, account_id, UNNEST(fees) AS f
              FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
                    PARTITION BY transaction_id ORDER BY received_at DESC) AS rn
                    FROM bank_transactions) WHERE rn = 1))""",
    "fact_payments": "SELECT DISTINCT * FROM bank_payments",
    "fact_balances": "SELECT * FROM bank_balances",
}

_RANGES = {"UInt8": 255, "UInt16": 65535, "UInt32": 4294967295, "UInt64": 18446744073709551615}
_DUCK_TYPES = {"UInt8": "SMALLINT", "UInt16": "INTEGER", "UInt32": "BIGINT", "UInt64": "DECIMAL(20,0)",
               "Float32": "FLOAT", "Float64": "DOUBLE", "String": "VARCHAR", "Date": "DATE"}


def _bad(col) -> str:
    conds = [] if col.nullable else [f"{col.name} IS NULL"]
    if col.kind in _RANGES:
        conds.append(f"({col.name} IS NOT NULL AND NOT ({col.name} BETWEEN 0 AND {_RANGES[col.kind]}))")
    return " OR ".join(conds) if conds else "FALSE"


def accepted_sql(table: str) -> str:
    spec = TABLES[table]
    cols = ", ".join(f"CAST({c.name} AS {_DUCK_TYPES[c.kind]}) AS {c.name}" for c in spec.columns)
    ok = " AND ".join(f"NOT ({_bad(c)})" for c in spec.columns)
    return f"SELECT {cols} FROM ({CANDIDATES_SQL[table]}) WHERE {ok}"


def rejected_sql(table: str) -> str:
    spec = TABLES[table]
    flags = ", ".join(f"CASE WHEN {_bad(c)} THEN '{c.name}' END" for c in spec.columns)
    key = spec.columns[0].name
    return (f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, failed_columns "
            f"FROM (SELECT *, list_sort(list_distinct(list_filter([{flags}], lambda x: x IS NOT NULL))) "
            f"AS failed_columns FROM ({CANDIDATES_SQL[table]})) WHERE len(failed_columns) > 0")


def with_accepted(*tables: str) -> str:
    """A WITH clause defining each named table as its accepted rows."""
    return "WITH " + ",\n".join(f"{t} AS ({accepted_sql(t)})" for t in tables) + "\n"


LOAD_SQL = {f"load_{t}": accepted_sql(t) for t in CANDIDATES_SQL}

WAREHOUSE_REJECTS_SQL = "\nUNION ALL\n".join(rejected_sql(t) for t in CANDIDATES_SQL)
