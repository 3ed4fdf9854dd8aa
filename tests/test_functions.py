from datetime import date, datetime

from pyspark.sql import functions as F

from brute import java_double_text
from marketlake.functions import (date_from_id, file_load_date, month_start, parse_date,
                                  parse_timestamp, report_date, text_to_double, text_to_int,
                                  text_to_long)
from marketlake.functions.dates import utc_day


def test_text_numbers(spark):
    rows = [("5",), ("5.0",), ("5.5",), ("1.0E7",), ("-3",), ("abc",), ("",), (None,), (" 5",),
            ("NaN",), ("12345678901234567890",), ("2.5e-3",)]
    df = spark.createDataFrame(rows, "t string").select(
        "t", text_to_double("t").alias("d"), text_to_long("t").alias("l"), text_to_int("t").alias("i"))
    got = {r.t: (r.d, r.l, r.i) for r in df.collect()}
    assert got["5"] == (5.0, 5, 5)
    assert got["5.0"] == (5.0, 5, 5)
    assert got["5.5"] == (5.5, None, None)
    assert got["1.0E7"] == (1e7, 10000000, 10000000)
    assert got["-3"] == (-3.0, -3, -3)
    for bad in ("abc", "", None, " 5", "NaN"):
        assert got[bad] == (None, None, None)
    assert got["12345678901234567890"][1] is None
    assert got["2.5e-3"][0] == 0.0025


def test_dates(spark):
    df = spark.createDataFrame(
        [("2024-01-03", "2024-01-04 09:15:00", 20240103, "history_20240103_000100.json"),
         ("0000-00-00", "", 20241293, "boards_20240230.json"),
         ("2024-02-30", "2024-13-01 00:00:00", 0, "junk.json"),
         (None, None, None, "aggregates_20241231_000000.json")],
        "d string, ts string, id bigint, f string")
    out = df.select(parse_date("d").alias("d"), parse_timestamp("ts").alias("ts"),
                    report_date(parse_timestamp("ts")).alias("rd"), date_from_id("id").alias("di"),
                    file_load_date("f").alias("fd")).collect()
    assert out[0] == (date(2024, 1, 3), datetime(2024, 1, 4, 9, 15), datetime(2024, 1, 4),
                      date(2024, 1, 3), date(2024, 1, 3))
    assert out[1] == (None, None, None, None, None)
    assert out[2] == (None, None, None, None, None)
    assert out[3] == (None, None, None, None, date(2024, 12, 31))


def test_month_start(spark):
    df = spark.createDataFrame([(date(2024, 2, 29),), (date(2024, 2, 1),)], "d date")
    assert df.agg(F.min(month_start("d"))).first()[0] == date(2024, 2, 1)


def test_whole_numbers_reach_the_ends_of_bigint(spark):
    texts = ["9.21E18", "-9.223372036854775808E18", "9.223372036854775808E18", "1E30", "2147483647.0", "2147483648.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(text_to_long("t"), text_to_int("t")).collect()]
    assert got == [(9210000000000000000, None), (-2 ** 63, None), (None, None), (None, None),
                   (2147483647, 2147483647), (2147483648, None)]


def test_utc_day_ignores_the_session_zone(spark):
    df = spark.sql("SELECT timestamp_micros(1704078000000000) t UNION ALL SELECT timestamp_micros(-1)")
    try:
        for zone in ("America/New_York", "UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = df.select(utc_day("t").cast("string")).collect()
            assert [d[0] for d in days] == ["2024-01-01", "1969-12-31"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_java_double_text_matches_spark_printing(spark):
    # Spark's JSON parser prints numbers the way the feed text must look.
    values = ["1.50", "12345678901.5", "100.00", "0.001", "0.0001", "1e7", "9999999.5", "97.60",
              "53679539.85", "-0.5", "2.5e-3"]
    body = '{"b": {"columns": ["x"], "data": [[%s]]}}' % ", ".join(values)
    df = spark.createDataFrame([(body,)], "body string").select(
        F.from_json("body", "b STRUCT<data: ARRAY<ARRAY<STRING>>>")["b"]["data"][0].alias("cells"))
    printed = df.first().cells
    assert printed == [java_double_text(float(v)) for v in values]
    assert printed[:3] == ["1.5", "1.23456789015E10", "100.0"]
