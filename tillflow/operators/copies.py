"""Copies of a record: how many there are, whether they agree, and which one comes first.

A key that very many rows share, such as a placeholder, must not gather in one task. So rows are counted
and compared by aggregates that combine before the shuffle, and only the copies of one place (a file, say)
are ranked together: a copy's rank is its rank in its own place plus the copies in earlier places. Rows without a
copy are nearly all; they are told apart by a hash of their key and aren't moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.groups import Keep, as_planned, groups_where, rows_of


def with_copies(rows: DataFrame, key: str, payload: Column, place: dict[str, Column], last: str,
                carry: str, keep: Keep = as_planned) -> DataFrame:
    """rows with what is known of the other rows of their key, which must not be null.

    copies counts the key's rows and payloads its distinct payloads. copy_rank numbers the rows from 1
    by place (compared field by field, nulls first), then by the column last. first_<carry> is the value
    that the first row has in carry, one of place's fields. keep stores the repeated keys and their ranked rows.
    """
    repeated = keep("repeated", groups_where(rows, [key], F.count("*") > 1))
    one = F.lit(1).cast("long")
    single = rows_of(rows, [key], repeated, inside=False).select(
        "*", one.alias("copies"), one.alias("payloads"), one.alias("copy_rank"), place[carry].alias(f"first_{carry}"))
    return single.union(keep("copies", _ranked(rows_of(rows, [key], repeated), key, payload, place, last, carry)))


def _ranked(rows: DataFrame, key: str, payload: Column, place: dict[str, Column], last: str, carry: str) -> DataFrame:
    placed = rows.withColumn("_place", F.struct(F.col(key).alias("_key"), *[c.alias(n) for n, c in place.items()]))
    several = (rows.groupBy(key, payload.alias("_payload")).agg(F.count("*").alias("_rows"))
               .groupBy(F.col(key).alias("_key")).agg(F.sum("_rows").alias("copies"), F.count("*").alias("payloads"))
               .filter("copies > 1"))
    places = placed.groupBy("_place").agg(F.count("*").alias("_rows"))
    so_far = Window.partitionBy("_key").orderBy("_place")
    places = places.join(several, F.col("_place._key") == F.col("_key")).select(
        "_place", "copies", "payloads", (F.sum("_rows").over(so_far) - F.col("_rows")).alias("_earlier"),
        F.first(f"_place.{carry}").over(so_far).alias("_first"))
    ranked = placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_place").orderBy(last)))
    one = F.lit(1).cast("long")
    return ranked.join(places, "_place", "left").select(
        *rows.columns, F.coalesce("copies", one).alias("copies"), F.coalesce("payloads", one).alias("payloads"),
        (F.col("_rank") + F.coalesce("_earlier", F.lit(0))).alias("copy_rank"),
        F.when(F.col("copies").isNull(), F.col(f"_place.{carry}")).otherwise(F.col("_first")).alias(f"first_{carry}"))
