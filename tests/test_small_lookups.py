import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tillflow.operators.groups import groups_where, rows_of
from tillflow.operators.ranking import global_row_number


@pytest.fixture
def large_tables(spark):
    """As with tables so large that Spark itself sends none of them to the rows of another."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _lines(spark):
    rows = [("h1", "known", True), ("h2", "known", False), ("h3", "plain", True), ("h4", "plain", False), ("h5", "old", False),
            ("h6", "stranger", True), ("h7", None, False), ("h8", "quiet", False)]
    return spark.createDataFrame(rows, "record_hash string, customer_id string, membership_active boolean")


def test_repeated_rows_are_found_without_shuffling_the_others(spark, large_tables):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "key string, n int")
    single = rows_of(rows, ["key"], groups_where(rows, ["key"], F.count("*") > 1), inside=False)
    assert [r.n for r in single.collect()] == [3]
    assert "SortMergeJoin" not in _plan(single)


def test_ranking_many_rows_takes_several_tasks(spark):
    ranked = global_row_number(spark.range(600_000), [F.col("id").desc()])
    assert ranked.select(F.spark_partition_id()).distinct().count() > 1
    assert ranked.filter(F.col("row_number") + F.col("id") != 600_000).isEmpty()
