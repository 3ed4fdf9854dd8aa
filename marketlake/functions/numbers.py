"""Reading numbers back from feed text.

Feed cells are stored as text. A cell counts as a number only when it is
plain decimal or E notation; anything else (blank, words, ``NaN``) is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or E-notation number, optional sign, nothing around it.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(c) -> Column:
    """Text to double; NULL when null or not a number."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def _whole(c: Column, lo: float, hi: float, target: str) -> Column:
    as_double = c.try_cast("double")
    fits = (as_double >= lo) & (as_double < hi) & (as_double == F.floor(as_double))
    return (F.when(c.rlike(INTEGER_PATTERN), c.try_cast(target))
             .when(c.rlike(NUMBER_PATTERN) & fits, as_double.cast(target)))


def text_to_long(c) -> Column:
    """Text to bigint for whole numbers only: ``5.0`` reads as 5, ``5.5`` as NULL."""
    return _whole(_col(c), -2.0 ** 63, 2.0 ** 63, "bigint")


def text_to_int(c) -> Column:
    """Text to int for whole numbers only."""
    return _whole(_col(c), -2.0 ** 31, 2.0 ** 31, "int")

