"""Document statuses on literal payloads, one per edge case."""

from datetime import datetime

import pytest

from marketlake.operators.documents import AGGREGATES, BOARDS, HISTORY, classify, latest_copies

HEADER_H = ('["boardid", "tradedate", "shortname", "secid", "numtrades", "value", "open", "low", '
            '"high", "legalcloseprice", "waprice", "close", "volume", "marketprice2", "marketprice3", '
            '"admittedquote", "mp2valtrd", "marketprice3tradesvalue", "admittedvalue", "waval", '
            '"tradingsession", "currencyid", "trendclspr"]')
ROW_H = ('["MAIN", "2024-01-03", "Sample", "S1", 12, 3030.5, 10.0, 9.5, 10.8, 10.2, 10.1, 10.2, 300, '
         '10.1, 10.1, null, 3030.5, 3030.5, null, 0, 3, "RUB", -0.4]')
ROW_H22 = ROW_H.replace(', -0.4]', ']')
AGG_HEADER = '["market_name", "market_title", "engine", "tradedate", "secid", "value", "volume", "numtrades", "updated_at"]'
AGG_ROW = '["shares", "Share market", "stock", "2024-01-03", "S1", 3030.5, 300, 12, "2024-01-04 09:15:00"]'

# Payloads below are made up for the test, one per documented edge case.
CASES = [
    (HISTORY, "", "missing"),
    (HISTORY, "<html><body>502 Bad Gateway</body></html>", "corrupt"),
    (HISTORY, '{"history": {"columns": ["a"], "data": [[1]]', "corrupt"),
    (HISTORY, "[1, 2]", "corrupt"),
    (HISTORY, '{"error": {"columns": ["message"], "data": [["request limit exceeded"]]}}', "no_block"),
    (HISTORY, '{"history": {"columns": %s, "data": []}}' % HEADER_H, "empty"),
    (HISTORY, '{"history": {"columns": %s, "data": null}}' % HEADER_H, "empty"),
    (HISTORY, '{"history": {"columns": %s}}' % HEADER_H, "empty"),
    (HISTORY, '{"history": {"columns": %s, "data": [%s, %s]}}' % (HEADER_H, ROW_H, ROW_H22), "bad_shape"),
    (HISTORY, '{"history": {"columns": %s, "data": [%s, %s]}, "cursor": {"columns": ["x"], "data": [[1]]}}'
     % (HEADER_H, ROW_H, ROW_H), "ok"),
    (AGGREGATES, '{"aggregates": {"columns": %s, "data": [%s]}}' % (AGG_HEADER, AGG_ROW), "ok"),
    (AGGREGATES, '{"aggregates": {"columns": %s, "data": [%s]}}'
     % (AGG_HEADER.replace('"secid"', '"security"'), AGG_ROW), "bad_shape"),
    (AGGREGATES, '{"aggregates": {"columns": %s, "data": [%s]}}'
     % (AGG_HEADER, AGG_ROW.replace(', "2024-01-04 09:15:00"]', "]")), "bad_shape"),
    (BOARDS, '{"boards": {"columns": ["boardid", "title"], "data": [["MAIN", "Main"]]}}', "ok"),
    (BOARDS, '{"boards": {"columns": ["boardid", "title"], "data": [["MAIN"]]}}', "bad_shape"),
    (BOARDS, '{"boards": {"columns": ["boardid", "title"], "data": []}}', "empty"),
    (BOARDS, '{"boards": {"data": [["MAIN", "Main"]]}}', "bad_shape"),
    (BOARDS, '{"boards": {"columns": ["boardid", null], "data": [["MAIN", "Main"]]}}', "bad_shape"),
    (BOARDS, '{"boards": {"columns": ["boardid"], "data": [["MAIN"]]}}<html>502</html>', "corrupt"),
    (BOARDS, '{"boards": {"columns": ["boardid"], "data": [["MAIN"]]}} {"boards": null}', "corrupt"),
    (BOARDS, "{'boards': {'columns': ['boardid'], 'data': [['MAIN']]}}", "corrupt"),
    (BOARDS, ' \n{"boards": {"columns": ["boardid"], "data": [["MAIN"]]}}\n ', "ok"),
    (BOARDS, "null", "corrupt"),
    # whole documents with text behind them, as left by an interrupted or doubled write
    *[(feed, '{"%s": {"columns": [], "data": []}}%s' % (feed.block, rest), "corrupt")
      for feed in (HISTORY, AGGREGATES, BOARDS)
      for rest in ("}", "} junk", "}{", ',"x":1', "] junk", "]}", ",{}", ",null", '],"length":1}')],
]


@pytest.mark.parametrize("feed,body,status", CASES)
def test_document_status(spark, feed, body, status):
    name = f"{feed.name}_20240103_000000.json"
    docs = spark.createDataFrame([(name, datetime(2024, 1, 4), len(body.encode()), body)],
                                 "file_name string, fetched_at timestamp, size_bytes bigint, body string")
    assert classify(docs, feed).first().status == status


def test_latest_copy_per_file(spark):
    rows = [("a.json", datetime(2024, 1, 1), 1, "old"), ("a.json", datetime(2024, 1, 2), 1, "new"),
            ("a.json", datetime(2024, 1, 2), 1, "new"), ("b.json", datetime(2024, 1, 1), 1, "only")]
    docs = spark.createDataFrame(rows, "file_name string, fetched_at timestamp, size_bytes bigint, body string")
    for limit in (1_000_000, 0):  # broadcast path and shuffle path
        got = sorted((r.file_name, r.body) for r in latest_copies(docs, limit).collect())
        assert got == [("a.json", "new"), ("b.json", "only")]
