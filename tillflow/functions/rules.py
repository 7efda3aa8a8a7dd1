"""Rules are (code, boolean Column) pairs. Every failing rule is reported, in order.

A rule whose predicate is NULL does not fire, which is SQL's three-valued logic and
is relied upon (for example, an unparsable VAT rate passes the VAT rule).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def codes(rules: Iterable[Rule]) -> Column:
    """Pipe-joined codes of the rules that hold; the empty string when none does."""
    return F.concat_ws("|", *[F.when(pred, F.lit(code)) for code, pred in rules])


def dynamic_codes(parts: Iterable[Column]) -> Column:
    """Pipe-joins already computed code strings, skipping NULL and empty parts."""
    return F.concat_ws("|", *[F.nullif(p, F.lit("")) for p in parts])


def status(error_codes: Column, warning_codes: Column) -> Column:
    return (
        F.when(error_codes != "", F.lit("QUARANTINED"))
        .when(warning_codes != "", F.lit("ACCEPTED_WITH_WARNING"))
        .otherwise(F.lit("ACCEPTED"))
    )


def has_token(flag_col: Column, prefix: str) -> Column:
    """True when a pipe-joined quality flag has a token starting with prefix (e.g. 'ERR:')."""
    return flag_col.rlike(r"(^|\|)" + prefix)
