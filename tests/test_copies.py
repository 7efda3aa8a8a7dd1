"""Copies of records: counts, agreement and order, also where one key has most rows."""

import random

from pyspark.sql import functions as F

from tillflow.operators.copies import with_copies
from tillflow.sources.tables import TableStore


def test_copies_match_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randrange(60) if i % 3 else 0}", rng.choice("ab") if i % 5 == 0 else "a", rng.choice([None, 1, 2, 3]),
             rng.choice("xyz"), i) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, payload string, day int, file string, id int").repartition(5)
    found = with_copies(df, "key", F.col("payload"), {"day": F.col("day"), "file": F.col("file")}, "id", carry="file").collect()
    assert len(found) == len(rows)
    for r in found:
        same = sorted((x for x in rows if x[0] == r.key), key=lambda x: (x[2] or 0, x[3], x[4]))
        assert (r.copies, r.payloads) == (len(same), len({x[1] for x in same}))
        assert (same[r.copy_rank - 1][4], r.first_file) == (r.id, same[0][3])


def test_rows_of_one_frequent_key_spread_over_tasks(spark):
    df = spark.range(4000).select(F.lit("0" * 32).alias("key"), F.lit("same").alias("payload"), (F.col("id") % 40).alias("file"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ranked = with_copies(df, "key", F.col("payload"), {"file": F.col("file")}, "id", carry="file")
        tasks = ranked.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == 4 and max(t["count"] for t in tasks) < 2400
        assert ranked.agg(F.count_distinct("copy_rank"), F.max("copy_rank")).first()[:] == (4000, 4000)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_clustered_table_keeps_a_day_in_few_files(spark):
    df = spark.range(8000).select(F.expr("date_add(date'2024-01-01', cast(id % 100 as int))").alias("day"), (F.col("id") % 7).alias("store"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = TableStore(spark).put("clustered", df, cluster_by=["day", "store"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = table.groupBy("day").agg(F.count_distinct("_metadata.file_path").alias("files")).agg(F.max("files"), F.sum("files")).first()
    assert table.select("_metadata.file_path").distinct().count() == 4 and files[0] <= 2 and files[1] <= 103


def test_rows_without_a_copy_stay_in_place(spark):
    df = spark.range(500).select((F.col("id") % 490).cast("string").alias("key"), F.lit("same").alias("payload"), F.lit("f").alias("file"), "id")
    store = TableStore(spark)
    found = with_copies(df, "key", F.col("payload"), {"file": F.col("file")}, "id", carry="file", keep=store.put)
    assert found.filter("copies > 1").count() == 20 and found.count() == 500
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
