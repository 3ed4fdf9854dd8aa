"""Words as native column expressions: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """All words of a text in order; a null or blank text has none."""
    pieces = F.split(F.coalesce(text, F.lit("")), GAP)
    return F.filter(pieces, lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text, without building them twice; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, GAP))).cast("long")
