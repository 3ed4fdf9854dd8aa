"""Date and time functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never throw on bad input: a value that
is not a real date becomes NULL instead of failing the job under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a landed file name: <feed>_<yyyyMMdd>[_<first row>].json
FILE_DATE_PATTERN = r"_(\d{8})(?:_\d+)?\.json$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; NULL when the text is not a real date (``0000-00-00``)."""
    return F.try_to_date(_col(c), fmt)


def utc_day(c) -> Column:
    """UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def parse_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp in the session zone; NULL when malformed or empty."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def report_date(ts) -> Column:
    """A timestamp truncated to midnight of its day, kept as a timestamp."""
    return F.date_trunc("DAY", _col(ts))


def file_load_date(file_name="file_name") -> Column:
    """The request date written into a landed file's name, as a date."""
    digits = F.regexp_extract(_col(file_name), FILE_DATE_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def date_from_id(date_id="date_id") -> Column:
    """A ``yyyyMMdd`` number as a date; NULL when it is not a real day
    (0, 20241293, negative or too short)."""
    c = _col(date_id)
    text = F.when(c.between(10000101, 99991231), c.cast("string"))
    return F.try_to_date(text, "yyyyMMdd")


def date_id_of(d) -> Column:
    """The ``yyyyMMdd`` number of a date."""
    return F.date_format(_col(d), "yyyyMMdd").cast("bigint")


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "MM")
