"""Column functions: dates, numbers read from text, and file-name parsing."""

from marketlake.functions.dates import (
    date_from_id,
    date_id_of,
    file_load_date,
    month_start,
    parse_date,
    parse_timestamp,
    report_date,
)
from marketlake.functions.numbers import text_to_double, text_to_long, text_to_int

__all__ = [
    "date_from_id",
    "date_id_of",
    "file_load_date",
    "month_start",
    "parse_date",
    "parse_timestamp",
    "report_date",
    "text_to_double",
    "text_to_int",
    "text_to_long",
]
