"""Column-level helpers: lenient parsing, rule codes, hashing and rounded ratios."""

from tillflow.functions.parsing import (
    blank_to_null,
    flag,
    parse_date,
    parse_decimal,
    parse_int,
    parse_timestamp,
    trimmed,
)
from tillflow.functions.rules import codes, has_token, status
from tillflow.functions.values import (
    brand_alias,
    pct,
    ratio,
    sha256_hex,
    sha256_of,
    weekday_sunday_one,
)

__all__ = [
    "blank_to_null", "flag", "parse_date", "parse_decimal", "parse_int", "parse_timestamp", "trimmed",
    "codes", "has_token", "status",
    "brand_alias", "pct", "ratio", "sha256_hex", "sha256_of", "weekday_sunday_one",
]
