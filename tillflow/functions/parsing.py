"""Lenient typing of text fields: a value that does not parse becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string read as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def flag(c: str | Column) -> Column:
    """true/1 and false/0 in any case and padding; anything else is NULL.

    A plain cast would also accept 'yes' and 't', which the feeds must not.
    """
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isin("true", "1"), F.lit(True)).when(v.isin("false", "0"), F.lit(False))


def parse_int(c: str | Column) -> Column:
    return F.trim(_col(c)).try_cast("int")


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def parse_date(c: str | Column) -> Column:
    """yyyy-MM-dd; impossible dates such as 2025-02-30 and other layouts are NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))


def parse_timestamp(date_col: str | Column, time_col: str | Column) -> Column:
    """Joins a yyyy-MM-dd date and an HH:mm:ss time into a timestamp; 25:00:00 is NULL."""
    text = F.concat(F.trim(_col(date_col)), F.lit(" "), F.trim(_col(time_col)))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
