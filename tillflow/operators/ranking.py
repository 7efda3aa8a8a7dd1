"""Global row numbers without a single-partition window.

`Window.orderBy(...)` with no partition moves every row to one task. For a dimension that
grows with the data (customers) we instead range-partition on the sort key, number rows
inside each partition, count the rows per partition (one small row per partition), turn the
counts into offsets and add them back through a broadcast join. The sort order must be total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      cfg: Config = DEFAULT, store=None, store_name: str | None = None) -> DataFrame:
    """Adds `name` = 1..n following `order`, which must be a total order.

    When a TableStore is given, the numbered partitions are written once so the counts and
    the numbering read the same files.
    """
    n_rows = df.count()
    parts = max(1, -(-n_rows // cfg.rank_rows_per_partition))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    if store is not None and store_name:
        numbered = store.put(store_name, numbered)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        numbered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), on="_part")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_mid", "_offset", "_first")
    )
