"""The gated refresh, and the logs of what it sets aside."""

import os

import pytest
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.plans import audits, run_tables
from tillflow.plans.medallion import Medallion
from tillflow.sources.tables import checkpoint_root

TABLES = ("pos_lines", "pos_returns", "store_master", "customer_master", "product_master", "price_versions")


def metrics(spark, folder, source):
    found = run_tables.published_table(spark, jobs.review_folder(spark, folder), f"{source}_quality_metrics")
    return {r.metric_name: r.metric_value for r in found.collect()}


def test_an_unfinished_run_shows_nothing(spark, tmp_path):
    root, table = str(tmp_path), spark.range(3)
    assert run_tables.published_table(spark, root, "a") is None
    run_tables.publish_run(spark, {"a": table, "b": table}, root, "first")
    broken = spark.range(2).select(F.raise_error(F.lit("made-up failure")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        run_tables.publish_run(spark, {"a": spark.range(9), "b": broken}, root, "second")
    assert run_tables.published_table(spark, root, "a").count() == 3


def test_digests_find_differing_rows(spark):
    rows = [(i, None if i % 7 == 0 else f"v{i}") for i in range(500)]
    left, right = (spark.createDataFrame(r, "k long, v string") for r in (rows + rows[:2], rows[::-1] + [rows[0], (3, None)]))
    assert [tuple(r) for r in audits.table_digest_compare(left, left.repartition(5), "k").select("side", "digests_equal").collect()] == [("summary", True)]
    found = {(r.side, r.k, r.v) for r in audits.table_digest_compare(left, right, "k").collect()}
    assert found == {("left_only", 1, "v1"), ("right_only", 3, None), ("summary", None, None)}


def test_lines_typed_for_comparison_only_are_not_written(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    Medallion.for_folder(spark, folder).bronze_sales
    stored = set(os.listdir(checkpoint_root(spark)))
    assert [tuple(r) for r in jobs.table_digest_compare(spark, folder).select("side", "digests_equal").collect()] == [("summary", True)]
    assert set(os.listdir(checkpoint_root(spark))) == stored


def test_refresh_runs_in_methods_that_the_jvm_compiles(spark, data_dir):
    Medallion(spark, f"{data_dir}/sf0.001", materialize=False)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_logs_match_the_reconciliations(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    log = {(r.source_name, r.reason): r["count"] for r in
           jobs.set_aside_log(spark, folder).groupBy("source_name", "reason").count().collect()}
    sales, returns = (f(spark, folder).first() for f in (jobs.sales_routing_reconciliation, jobs.return_routing_reconciliation))
    reused = "_REUSED_WITH_DIFFERENT_PAYLOAD"
    assert log.get(("sales", "RECORD_HASH" + reused), 0) == sales.conflict_rows
    assert log.get(("sales", "EXACT_POS_RETRY"), 0) == sales.retry_rows
    assert log.get(("returns", "RETURN_ID" + reused), 0) == returns.conflict_rows
    assert log.get(("returns", "EXACT_RETURN_RETRY"), 0) == returns.retry_rows
    for job, rows in ((jobs.sales_review, sales.sale_review_rows), (jobs.void_review, sales.void_review_rows), (jobs.return_review, returns.review_rows)):
        review = job(spark, folder)
        assert review.count() == rows == review.filter("review_reasons <> ''").count()
