"""Physical plans: one parse per document, no Python in loaders, pruned
scans, and per-task limits for top-k."""

import contextlib
import io
import re

from marketlake.plans import banking, feeds, market


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_loaders_parse_once_without_python(spark, small):
    for fn in (feeds.load_quote_history, feeds.load_market_aggregates):
        plan = _plan(fn(spark, small))
        tree = plan.split("\n\n")[0]
        assert len(re.findall(r"Generate", tree)) == 2, tree   # the parse fence and the row explode
        assert len(set(re.findall(r"from_json\(", plan))) >= 1
        assert plan.count("explode(array(from_json(") == 1 and plan.count("from_json(") == plan.count("explode(array(from_json(")
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "BroadcastHashJoin" in plan     # repeated files found by a narrow aggregate


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(banking.daily_transaction_totals(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<.*)", plan)
    assert schemas and all("fees" not in s and "booked_at" not in s for s in schemas)
    assert "SortAggregate" not in plan


def test_top_k_limits_each_task(spark, small):
    plan = _plan(market.top_securities_by_value(spark, small))
    assert "WindowGroupLimit" in plan
