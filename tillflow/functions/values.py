"""Hashes, brand alias, calendar parts and rounded ratios shared by every layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of a string column (NULL stays NULL)."""
    return F.sha2(c, 256)


def sha256_of(*cols: Column) -> Column:
    """SHA-256 over values joined by '||', with NULL read as the empty string."""
    return F.sha2(F.concat_ws("||", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]), 256)


def brand_alias(c: Column, cfg: Config = DEFAULT) -> Column:
    """Reads the catalogue's house-brand spelling (any case) as the tills' brand."""
    return F.when(F.lower(c) == cfg.house_brand_alias, F.lit(cfg.house_brand)).otherwise(c)


def weekday_sunday_one(d: Column) -> Column:
    """Weekday with Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(d)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is NULL or 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int = 2, out: str = "decimal(20,2)") -> Column:
    """round(num / den * 100, places) computed in decimals, NULL when den is 0 or NULL."""
    # decimal(20,4) operands keep 14 digits of scale in the quotient, so the final
    # half-up rounding is not disturbed by an earlier one.
    n = num.cast("decimal(20,4)")
    d = F.nullif(den.cast("decimal(20,4)"), F.lit(0).cast("decimal(20,4)"))
    return F.round(F.try_divide(n * F.lit(100), d), places).cast(out)


def money(c: Column, out: str = "decimal(20,2)") -> Column:
    return F.round(c, 2).cast(out)
