"""Finding the few groups of rows that need a closer look, without moving all rows.

Repeats and contradictions are rare, yet to find them by grouping whole rows would shuffle all of them. So
only a hash of each group's key is grouped first. What follows works on the rows of the groups found,
which keep their places: the hashes are few enough to be sent to them, or else Spark joins by hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import sent_if_few

#: Stores a small table under a name and returns it as read back, so that Spark knows its size.
Keep = Callable[[str, DataFrame], DataFrame]


def as_planned(name: str, table: DataFrame) -> DataFrame:
    """Stores nothing."""
    return table


def groups_where(rows: DataFrame, keys: list[str], holds: Column) -> DataFrame:
    """Hashes of the groups for which an aggregate holds; groups that share a hash are judged as one."""
    return rows.groupBy(F.xxhash64(*keys).alias("_group")).agg(holds.alias("_holds")).filter("_holds").select("_group")


def rows_of(rows: DataFrame, keys: list[str], groups: DataFrame, inside: bool = True) -> DataFrame:
    """The rows inside such groups, or all others."""
    hashed = rows.withColumn("_group", F.xxhash64(*keys))
    return hashed.join(sent_if_few(groups), "_group", "left_semi" if inside else "left_anti").select(*rows.columns)
