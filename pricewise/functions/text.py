"""Text parsing rules shared by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written yyyy-M-d: four-digit year, one- or two-digit month
# and day, nothing before or after.
YMD_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Text of an optionally signed integer.
INTEGER_RE = r"^[+-]?[0-9]+$"
# Text of a plain decimal number (no exponent, no NaN, no thousands marks).
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_ymd(text: Column) -> Column:
    """A real calendar date written yyyy-M-d, else null (2023-02-30 is null)."""
    return F.when(text.rlike(YMD_RE), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Plain decimal text as a double, else null (N/A, NaN, empty, 1e5)."""
    return F.when(text.rlike(DECIMAL_RE), text.try_cast("double"))


def trim_space(text: Column) -> Column:
    """``text`` without white space of any kind at its ends; ``F.trim`` removes spaces only."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def split_tokens(text: Column, sep: str = ",", trim: bool = True) -> Column:
    """Split a joined list; optionally trim tokens; drop empty tokens."""
    parts = F.split(text, sep)
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    return F.filter(parts, lambda t: t != "")
