"""Profile conformance, survivor ranking and context-conflict detection.

All three are keyed operations: each costs one shuffle on its key, and windows that share
a partitioning reuse that one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.values import sha256_of
from tillflow.operators.groups import Keep, as_planned, groups_where, rows_of


def with_profile_stats(df: DataFrame, key: str, attrs: list[Column], hash_name: str = "profile_hash") -> DataFrame:
    """Adds a hash of the attributes, the rows per key and the distinct profiles per key.

    A key with two or more profiles is a conflict: the latest snapshot does not win.
    """
    w = Window.partitionBy(key)
    return (
        df.withColumn(hash_name, sha256_of(*attrs))
        .withColumn("source_rows", F.count(F.lit(1)).over(w))
        .withColumn("distinct_profiles", F.size(F.collect_set(hash_name).over(w)))
    )


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def conflicting_fields(df: DataFrame, key: str, fields: list[str], keep: Keep = as_planned) -> DataFrame:
    """One row per key whose rows disagree on any field, NULL counted as a value of its own.

    Uses only min, max and counts (fully map-side combinable) instead of distinct counts:
    a field has two or more values when min <> max, or when it has both NULL and non-NULL rows.
    Only keys whose rows have different hashes over all fields get that far.
    """
    whole = F.xxhash64(*fields, *[F.isnull(f) for f in fields])  # a hash passes over NULL, so say where they are
    df = rows_of(df, [key], keep("suspects", groups_where(df, [key], F.min(whole) != F.max(whole))))
    aggs = [F.count(F.lit(1)).alias("lines")]
    for f in fields:
        aggs += [
            F.min(f).alias(f"_min_{f}"),
            F.max(f).alias(f"_max_{f}"),
            F.count(f).alias(f"_cnt_{f}"),
        ]
    stats = df.groupBy(key).agg(*aggs)
    flags = [
        F.when(
            (F.col(f"_min_{f}") != F.col(f"_max_{f}"))
            | ((F.col(f"_cnt_{f}") > 0) & (F.col(f"_cnt_{f}") < F.col("lines"))),
            F.lit(f),
        )
        for f in sorted(fields)
    ]
    return (
        stats.select(key, "lines", F.array_compact(F.array(*flags)).alias("conflicting_fields"))
        .filter(F.size("conflicting_fields") > 0)
    )
