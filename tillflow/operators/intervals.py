"""Interval operators over effective-dated rows with inclusive [start, end] days.

- `overlap_flags`: marks every row that shares a day with another row of its key, with two
  windows over the start order (no self-join).
- `overlap_pairs`: lists intersecting pairs through a bucketed range join: each interval is
  replicated into the fixed-width day buckets it touches and only rows sharing a bucket are
  compared, so no key ever compares all its rows with each other. A pair is kept in exactly
  one bucket: the one holding the first shared day.
- `point_segments`: cuts each key's timeline into elementary segments at every interval
  boundary, with the number of intervals covering the segment and the latest-starting one.
  A fact then finds its interval with one equi-join plus a range condition that matches at
  most one segment, so the large side is never multiplied or regrouped.
- `asof_segments`: the as-of form: version i owns [start_i, start_{i+1}).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def overlap_flags(df: DataFrame, key: str, start: str, end: str, tie: list[str],
                  name: str = "has_overlap") -> DataFrame:
    """Ordered by start (then tie columns), a row overlaps when the furthest end among earlier
    rows reaches its start, or the next row starts on or before its end."""
    order = [F.col(start), F.col(end)] + [F.col(t) for t in tie]
    w = Window.partitionBy(key).orderBy(*order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_reach", F.max(end).over(earlier))
        .withColumn("_next_start", F.lead(start).over(w))
        .withColumn(name, F.coalesce(F.col("_reach") >= F.col(start), F.lit(False))
                    | F.coalesce(F.col("_next_start") <= F.col(end), F.lit(False)))
        .drop("_reach", "_next_start")
    )


def _bucket(d: Column, days: int) -> Column:
    return F.floor(F.datediff(d, F.lit("1970-01-01").cast("date")) / F.lit(days)).cast("long")


def overlap_pairs(df: DataFrame, key: str, start: str, end: str, order: list[str], bucket_days: int = 31) -> DataFrame:
    """Unordered pairs of distinct rows of one key whose inclusive intervals share a day.

    `order` names the columns that order a pair: side a sorts before side b on them.
    Output columns: key, <c>_a and <c>_b for start, end and the order columns, shared_days.
    """
    cols = list(dict.fromkeys([start, end] + order))
    base = df.select(key, *cols).withColumn(
        "_bucket",
        F.explode(F.sequence(_bucket(F.col(start), bucket_days), _bucket(F.col(end), bucket_days))),
    )
    a = base.select(F.col(key), F.col("_bucket"), *[F.col(c).alias(f"{c}_a") for c in cols])
    b = base.select(F.col(key), F.col("_bucket"), *[F.col(c).alias(f"{c}_b") for c in cols])
    first_shared = F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))
    a_before_b = F.struct(*[F.col(f"{c}_a") for c in order]) < F.struct(*[F.col(f"{c}_b") for c in order])
    joined = a.join(b, on=[key, "_bucket"], how="inner").filter(
        a_before_b
        & (F.col(f"{start}_b") <= F.col(f"{end}_a"))
        & (F.col(f"{start}_a") <= F.col(f"{end}_b"))
        & (_bucket(first_shared, bucket_days) == F.col("_bucket"))
    )
    shared = F.datediff(F.least(F.col(f"{end}_a"), F.col(f"{end}_b")), first_shared) + 1
    return joined.drop("_bucket").withColumn("shared_days", shared.cast("int"))


def point_segments(intervals: DataFrame, key: str, start: str, end: str, pick: list[Column],
                   carry: list[str]) -> DataFrame:
    """Elementary segments [seg_start, seg_end) per key with `matches` (intervals covering the
    segment) and the carried columns of the covering interval that sorts first by `pick`.
    Days covered by no interval give no segment."""
    bounds = (
        intervals.select(key, F.col(start).alias("seg_start"))
        .unionByName(intervals.select(key, F.date_add(F.col(end), 1).alias("seg_start")))
        .distinct()
    )
    w = Window.partitionBy(key).orderBy("seg_start")
    segs = bounds.withColumn("seg_end", F.lead("seg_start").over(w)).filter(F.col("seg_end").isNotNull())
    iv = intervals.select(key, F.col(start).alias("_s"), F.col(end).alias("_e"), *dict.fromkeys(carry))
    cover = segs.join(iv, on=key).filter((F.col("_s") <= F.col("seg_start")) & (F.col("_e") >= F.col("seg_start")))
    wr = Window.partitionBy(key, "seg_start").orderBy(*pick)
    ranked = (
        cover.withColumn("matches", F.count(F.lit(1)).over(Window.partitionBy(key, "seg_start")))
        .withColumn("_r", F.row_number().over(wr))
        .filter(F.col("_r") == 1)
    )
    return ranked.select(key, "seg_start", "seg_end", "matches", *carry)


def asof_segments(versions: DataFrame, key: str, start: str) -> DataFrame:
    """Each version owns [start, next start); the last one is open-ended (seg_end NULL)."""
    w = Window.partitionBy(key).orderBy(F.col(start))
    return versions.withColumn("asof_start", F.col(start)).withColumn("asof_end", F.lead(start).over(w))


def in_segment(point: Column, seg_start: Column, seg_end: Column) -> Column:
    return (point >= seg_start) & (seg_end.isNull() | (point < seg_end))
