"""Landed text fields described once: how a field is read, and when its value can't be used.

A Field names a column, the kind of value it holds and the error code of a value that is missing or
unreadable. Typing and the error rules of a feed both follow from its list of fields.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions import parsing
from tillflow.functions.rules import Rule


@dataclass(frozen=True)
class Field:
    """kind: key (needed), text (as it is), optional, date, flag, whole, money or pattern.

    allowed: the values of a text field, or the regular expression of a pattern. size: digits of a money field.
    """
    name: str
    kind: str
    code: str = ""
    allowed: tuple[str, ...] | str = ()
    size: tuple[int, int] = (10, 2)

    def typed(self) -> Column:
        readers = {"key": parsing.blank_to_null, "optional": parsing.blank_to_null, "date": parsing.parse_date,
                   "flag": parsing.flag, "whole": parsing.parse_int, "pattern": parsing.blank_to_null,
                   "money": lambda c: parsing.parse_decimal(c, *self.size)}
        return readers.get(self.kind, parsing.trimmed)(self.name).alias(self.name)

    def unusable(self) -> Column:
        value = F.col(self.name)
        if self.kind == "text":  # an enumeration that is left out is no error
            return value.isNotNull() & ~value.isin(*self.allowed)
        return value.isNull() if self.kind != "pattern" else ~F.coalesce(value.rlike(self.allowed), F.lit(False))


def typed(fields: list[Field]) -> list[Column]:
    return [f.typed() for f in fields]


def error_rules(fields: list[Field]) -> list[Rule]:
    return [(f"ERR:{f.code}", f.unusable()) for f in fields if f.code]
