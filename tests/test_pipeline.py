"""End-to-end laws over the bundled tables: routes sum to the input and marts sum to the facts."""

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.oracles import ORACLE_SQL


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_sales_routes_reconcile(spark, folder):
    rec = jobs.sales_routing_reconciliation(spark, folder).first()
    routed = (rec.conflict_rows + rec.retry_rows + rec.sale_rows + rec.sale_review_rows + rec.void_rows
              + rec.void_review_rows)
    assert rec.bronze_rows == routed + rec.unrouted_rows
    odd_status = jobs._m(spark, folder).sales_survivors.filter(
        ~F.col("order_status").isin("Completed", "Voided") | F.col("order_status").isNull()).count()
    assert rec.unrouted_rows == odd_status


def test_return_routes_reconcile(spark, folder):
    assert jobs.return_routing_reconciliation(spark, folder).first().unrouted_rows == 0


def test_marts_sum_to_trusted_net(spark, folder):
    total = jobs.sales_routing_reconciliation(spark, folder).first().trusted_net_sales_eur
    for job in (jobs.daily_sales, jobs.hourly_traffic, jobs.store_performance, jobs.product_performance):
        got = job(spark, folder).agg(F.sum("net_sales_eur")).first()[0]
        assert abs(Decimal(got) - total) <= Decimal("0.02"), job.__name__


def test_gold_reconciliation_passes(spark, folder):
    assert {r.status for r in jobs.gold_revenue_reconciliation(spark, folder).collect()} == {"PASS"}


def test_keys_are_unique(spark, folder):
    for job, key in ((jobs.trusted_sales, ["record_hash"]), (jobs.trusted_returns, ["return_id"]),
                     (jobs.customer_ltv, ["customer_id"]), (jobs.basket_analysis, ["basket_id"]),
                     (jobs.store_dimension, ["store_id"]), (jobs.price_history_scd2,
                                                             ["product_id", "effective_from", "effective_to"])):
        df = job(spark, folder)
        assert df.count() == df.select(*key).distinct().count(), job.__name__


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_against_duckdb(spark, folder, name):
    con = duckdb.connect()
    for t in ("pos_lines", "pos_returns", "store_master", "customer_master", "product_master", "price_versions"):
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    norm = lambda rows: sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)
    assert norm(got) == norm(want)
