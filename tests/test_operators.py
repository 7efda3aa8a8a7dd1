import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillflow.operators.intervals import overlap_flags, overlap_pairs, point_segments
from tillflow.operators.profiles import conflicting_fields
from tillflow.operators.ranking import global_row_number

D = dt.date


def test_overlap_flags_edges(spark):
    rows = [("a", D(2025, 1, 1), D(2025, 1, 10)), ("a", D(2025, 1, 10), D(2025, 1, 20)),
            ("b", D(2025, 1, 1), D(2025, 1, 10)), ("b", D(2025, 1, 11), D(2025, 1, 20)),
            ("c", D(2025, 1, 1), D(2025, 1, 10)), ("c", D(2025, 1, 12), D(2025, 1, 20))]
    df = spark.createDataFrame(rows, "k string, s date, e date")
    out = {(r.k, r.s): r.has_overlap for r in overlap_flags(df, "k", "s", "e", tie=[]).collect()}
    assert out[("a", D(2025, 1, 1))] and out[("a", D(2025, 1, 10))]
    assert not any(v for (k, _), v in out.items() if k in ("b", "c"))


def test_overlap_pairs_equal_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(5):
        for i in range(12):
            s = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 300))
            rows.append((f"k{k}", i, s, s + dt.timedelta(days=rnd.randint(0, 60))))
    df = spark.createDataFrame(rows, "k string, id int, s date, e date")
    got = {(r.k, r.id_a, r.id_b, r.shared_days)
           for r in overlap_pairs(df, "k", "s", "e", order=["s", "e", "id"], bucket_days=10).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and (a[2], a[3], a[1]) < (b[2], b[3], b[1]) and b[2] <= a[3] and a[2] <= b[3]:
                want.add((a[0], a[1], b[1], (min(a[3], b[3]) - max(a[2], b[2])).days + 1))
    assert got == want


def test_point_segments_first_last_day_and_gap(spark):
    v = spark.createDataFrame([("p", D(2025, 1, 1), D(2025, 1, 10), 1.0), ("p", D(2025, 1, 15), D(2025, 1, 31), 2.0)],
                              "k string, s date, e date, price double")
    seg = point_segments(v, "k", "s", "e", pick=[F.col("s").desc()], carry=["s", "price"])
    facts = spark.createDataFrame([(D(2025, 1, 1),), (D(2025, 1, 10),), (D(2025, 1, 12),), (D(2025, 1, 31),)], "d date")
    j = facts.join(seg, (F.col("d") >= F.col("seg_start")) & (F.col("d") < F.col("seg_end")), "left")
    got = {r.d: r.price for r in j.collect()}
    assert got == {D(2025, 1, 1): 1.0, D(2025, 1, 10): 1.0, D(2025, 1, 12): None, D(2025, 1, 31): 2.0}


def test_conflicting_fields_null_is_a_value(spark):
    df = spark.createDataFrame([("t1", "b1", "c1"), ("t1", "b1", None), ("t2", "b2", "c2"), ("t2", "b3", "c2")],
                               "tx string, basket string, cust string")
    out = {r.tx: r.conflicting_fields for r in conflicting_fields(df, "tx", ["basket", "cust"]).collect()}
    assert out == {"t1": ["cust"], "t2": ["basket"]}


def test_global_row_number_matches_window(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(f"c{i:04d}", rnd.randint(0, 50)) for i in range(500)], "id string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    from tillflow.config import Config
    got = global_row_number(df, order, "rn", cfg=Config(rank_rows_per_partition=60))
    want = df.withColumn("rn2", F.row_number().over(Window.orderBy(*order)))
    j = got.join(want, "id")
    assert j.filter(F.col("rn") != F.col("rn2")).count() == 0
    assert j.count() == 500


def test_a_null_in_a_longer_key_is_no_duplicate(spark):
    from tillflow.plans.quality import _dupes

    df = spark.createDataFrame([(1, None), (1, "L"), (2, None), (2, None)], "hour int, size string")
    assert df.agg(_dupes(df, "hour", "size")).first()[0] == 1


def test_conflicts_where_a_null_changes_its_field(spark):
    rows = [("a", None, "x"), ("a", "x", None), ("b", None, "x"), ("b", None, "x"), (None, "x", "x"), (None, "x", "y")]
    found = conflicting_fields(spark.createDataFrame(rows, "k string, p string, q string"), "k", ["p", "q"]).collect()
    assert {(r.k, r.lines, *r.conflicting_fields) for r in found} == {("a", 2, "p", "q"), (None, 2, "q")}
