"""Combining one-row aggregates without cross joins.

Each part is an aggregate of one table tagged with a label; parts are unioned by name and a
grouped `first(ignorenulls)` folds them into one row per label. Only these few summary rows
move, never the tables they summarise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def stack_counts(parts: list[DataFrame], label: str, columns: list[str]) -> DataFrame:
    """Folds labelled partial rows into one row per label with the given columns."""
    merged = union_all(parts)
    return merged.groupBy(label).agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def one_row(parts: list[DataFrame]) -> DataFrame:
    """Folds one-row frames with disjoint columns into a single row."""
    merged = union_all(parts)
    cols = list(dict.fromkeys(c for p in parts for c in p.columns))
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def unpivot_rows(row: DataFrame, rows: list[list]) -> DataFrame:
    """Turns one metrics row into several output rows within a single projection.

    Each entry of `rows` is a list of aliased Columns over the metrics row; all entries must
    share names and types. The metrics plan runs once (a union of selects would rerun it).
    """
    structs = [F.struct(*cols) for cols in rows]
    return row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
