"""Plain-Python versions of the feed rules, used as test oracles.

They read the same tables with pyarrow and follow the documented rules row
by row, with no Spark involved, so a Spark plan can be compared with them.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq

HISTORY_WIDTH = 23
AGG_REQUIRED = ["market_name", "market_title", "engine", "tradedate", "secid",
                "value", "volume", "numtrades", "updated_at"]
FILE_DATE = re.compile(r"_(\d{8})(?:_\d+)?\.json$")


def java_double_text(x: float) -> str:
    """Shortest round-trip digits, Java layout: plain for 1e-3 <= |x| < 1e7
    with at least one digit after the point, else d.dddE<n>."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(abs(x))
    mant, _, exp = r.partition("e")
    exp = int(exp) if exp else 0
    digits = mant.replace(".", "")
    point = (mant.index(".") if "." in mant else len(mant)) + exp
    stripped = digits.lstrip("0")
    point -= len(digits) - len(stripped)
    digits = stripped.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return sign + "0." + "0" * (-point) + digits
        if point >= len(digits):
            return sign + digits + "0" * (point - len(digits)) + ".0"
        return sign + digits[:point] + "." + digits[point:]
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{point - 1}"


def cell_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double_text(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def latest_docs(path: str) -> list[dict]:
    best = {}
    for r in pq.read_table(path).to_pylist():
        cur = best.get(r["file_name"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            best[r["file_name"]] = r
    return list(best.values())


def load_date_of(name: str):
    m = FILE_DATE.search(name)
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def status_of(doc: dict, block: str):
    body = doc["body"]
    if body == "":
        return "missing", None
    try:
        obj = json.loads(body)
    except ValueError:
        return "corrupt", None
    if not isinstance(obj, dict):
        return "corrupt", None
    blk = obj.get(block)
    if not isinstance(blk, dict):
        return "no_block", None
    data = blk.get("data")
    if not data:
        return "empty", blk
    cols = blk.get("columns") or []
    if block == "history":
        if any(not isinstance(r, list) or len(r) != HISTORY_WIDTH for r in data):
            return "bad_shape", blk
    else:
        if block == "aggregates" and any(n not in cols for n in AGG_REQUIRED):
            return "bad_shape", blk
        if any(not isinstance(r, list) or len(r) != len(cols) for r in data):
            return "bad_shape", blk
    return "ok", blk


def history_rows(path: str, lineage: bool = False) -> list[tuple]:
    out = []
    for doc in latest_docs(path):
        st, blk = status_of(doc, "history")
        if st != "ok":
            continue
        ld = load_date_of(doc["file_name"])
        for pos, row in enumerate(blk["data"]):
            extra = (doc["file_name"], pos) if lineage else ()
            out.append((ld, *[cell_text(c) for c in row], *extra))
    return out


def _date(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d").date() if text else None
    except (ValueError, TypeError):
        return None


def _ts(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None
    except (ValueError, TypeError):
        return None


def _num(v, kind):
    t = cell_text(v)
    if t is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    x = float(t)
    if kind == "double":
        return x
    if re.fullmatch(r"[+-]?\d+", t):
        return int(t)
    return int(x) if x == math.floor(x) else None


def aggregate_rows(path: str, lineage: bool = False) -> list[tuple]:
    out = []
    for doc in latest_docs(path):
        st, blk = status_of(doc, "aggregates")
        if st != "ok":
            continue
        ld = load_date_of(doc["file_name"])
        cols = blk["columns"]
        for pos, row in enumerate(blk["data"]):
            extra = (doc["file_name"], pos) if lineage else ()
            cell = {n: row[cols.index(n)] for n in AGG_REQUIRED}
            upd = _ts(cell_text(cell["updated_at"]))
            out.append((ld, cell_text(cell["market_name"]), cell_text(cell["market_title"]),
                        cell_text(cell["engine"]), _date(cell_text(cell["tradedate"])),
                        cell_text(cell["secid"]), _num(cell["value"], "double"),
                        _num(cell["volume"], "long"), _num(cell["numtrades"], "long"), upd,
                        datetime(upd.year, upd.month, upd.day) if upd else None, *extra))
    return out


def doc_statuses(path: str, block: str) -> dict[str, str]:
    return {d["file_name"]: status_of(d, block)[0] for d in latest_docs(path)}


def day_counts(rows) -> dict:
    out = defaultdict(int)
    for r in rows:
        out[r] += 1
    return out


__all__ = ["aggregate_rows", "cell_text", "doc_statuses", "history_rows", "java_double_text",
           "latest_docs", "load_date_of", "date"]


def board_snapshot(path: str):
    """(load_date, names, typed rows) of the newest valid board document."""
    best = None
    for doc in latest_docs(path):
        st, blk = status_of(doc, "boards")
        ld = load_date_of(doc["file_name"])
        if st == "ok" and ld is not None and (best is None or ld > best[0]):
            best = (ld, blk)
    if best is None:
        return None
    ld, blk = best
    names = blk["columns"]
    kinds = []
    for i in range(len(names)):
        vals = [r[i] for r in blk["data"] if r[i] is not None]
        if not vals:
            kinds.append("string")
        elif all(isinstance(v, bool) for v in vals):
            kinds.append("boolean")
        elif all(isinstance(v, int) and not isinstance(v, bool) for v in vals):
            kinds.append("bigint")
        elif all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
            kinds.append("double")
        else:
            kinds.append("string")

    def conv(v, k):
        if v is None:
            return None
        if k == "double":
            return float(v)
        if k == "string":
            return v if isinstance(v, str) else cell_text(v)
        return v
    rows = [(ld, *[conv(r[i], kinds[i]) for i in range(len(names))]) for r in blk["data"]]
    return ld, names, kinds, rows


FAULTS = ["corrupt", "no_block", "bad_shape", "missing"]


def audit(paths: dict[str, str], starts: dict, end) -> dict:
    """{(feed, day): (status, n_docs, n_rows)} over the feeds' calendars."""
    from datetime import timedelta
    out = {}
    for feed, path in paths.items():
        per_day = defaultdict(list)
        for doc in latest_docs(path):
            st, blk = status_of(doc, feed)
            ld = load_date_of(doc["file_name"])
            if ld is not None:
                per_day[ld].append((st, len(blk["data"]) if st == "ok" else 0))
        d = starts[feed]
        while d <= end:
            docs = per_day.get(d, [])
            if not docs:
                out[(feed, d)] = ("missing", 0, 0)
            else:
                sts = {s for s, _ in docs}
                status = next((f for f in FAULTS if f in sts), "ok" if "ok" in sts else "empty")
                out[(feed, d)] = (status, len(docs), sum(n for _, n in docs))
            d += timedelta(days=1)
    return out


HISTORY_NAMES = ["load_date", "boardid", "tradedate", "shortname", "secid", "numtrades", "value", "open",
                 "low", "high", "legalcloseprice", "waprice", "close", "volume", "marketprice2",
                 "marketprice3", "admittedquote", "mp2valtrd", "marketprice3tradesvalue",
                 "admittedvalue", "waval", "tradingsession", "currencyid", "trendclspr",
                 "file_name", "row_pos"]


def current_quotes(path: str) -> dict:
    """{(boardid, secid, tradedate): row dict}: latest load day, then last
    in document order with pages ordered by file name."""
    best = {}
    for r in history_rows(path, lineage=True):
        row = dict(zip(HISTORY_NAMES, r))
        td = _date(row["tradedate"])
        if td is None or row["boardid"] is None or row["secid"] is None:
            continue
        key = (row["boardid"], row["secid"], td)
        order = (row["load_date"], row["file_name"], row["row_pos"])
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}


def number(text):
    t = text
    if t is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


AGG_NAMES = ["load_date", "market_name", "market_title", "engine", "tradedate", "secid", "value",
             "volume", "numtrades", "updated_at", "report_date", "file_name", "row_pos"]


def current_aggregates(path: str) -> dict:
    best = {}
    for r in aggregate_rows(path, lineage=True):
        row = dict(zip(AGG_NAMES, r))
        if row["market_name"] is None or row["secid"] is None or row["tradedate"] is None:
            continue
        key = (row["market_name"], row["secid"], row["tradedate"])
        upd = row["updated_at"]
        order = (upd is not None, upd or datetime.min, row["load_date"], row["file_name"], row["row_pos"])
        if key not in best or order > best[key][0]:
            best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}
