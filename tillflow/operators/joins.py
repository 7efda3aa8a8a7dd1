"""Joins that keep a large table from being moved or from piling up in one task.

Rows without a key match nothing, yet a shuffle would send them all to one task (walk-in sales
share the missing customer). They get keys of their own that no dimension has.

Small tables are sent to the rows of a large one. Spark does so by itself only up to a size that is the same for
all tables; beyond it, all rows of the large table are shuffled and sorted for each such join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few short columns that any executor can hold: some hundred megabytes.
FEW = 4_000_000


def sent_if_few(table: DataFrame, most: int = FEW) -> DataFrame:
    """table, to be sent to the rows it is joined with unless it has too many rows. It is counted, so store it first."""
    return F.broadcast(table) if table.count() <= most else table


def left_join_nullable_key(fact: DataFrame, dim: DataFrame, key: str, spread_by: str) -> DataFrame:
    """fact LEFT JOIN dim USING (key); rows without a key are spread by another column."""
    nowhere = F.concat(F.lit("\0"), F.xxhash64(spread_by).cast("string"))
    keyed = fact.withColumn("_key", F.coalesce(F.col(key), nowhere))
    return keyed.join(dim.withColumnRenamed(key, "_key"), "_key", "left").drop("_key")
