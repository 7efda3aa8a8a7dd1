"""Validation of the reporting views against their sources.

Every figure is an aggregate over a whole view or source table; the results are check rows
(check_name, expected, actual, status), so nothing but those rows reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.scalars import one_row, unpivot_rows

EXPECTED_CHECKS = 37


def reporting_checks(views: dict[str, DataFrame], m, tolerance: float = 0.01) -> DataFrame:
    v = views.__getitem__
    c = F.col
    cal = v("v_dim_date")
    metrics = one_row([
        v("v_fact_sales").agg(F.count(F.lit(1)).alias("view_sales"), F.count_distinct("record_hash").alias("sales_keys"),
                              F.count("record_hash").alias("sales_nonnull"),
                              F.coalesce(F.sum("net_sales_eur"), F.lit(0)).alias("view_net")),
        m.fact_sales.agg(F.count(F.lit(1)).alias("src_sales"),
                         F.coalesce(F.sum("net_sales_eur"), F.lit(0)).alias("src_net")),
        v("v_fact_returns").agg(F.count(F.lit(1)).alias("view_returns"),
                                F.count_distinct("return_id").alias("return_keys")),
        m.fact_returns.agg(F.count(F.lit(1)).alias("src_returns")),
        v("v_dim_store").agg(F.count(F.lit(1)).alias("view_stores"), F.count_distinct("store_id").alias("store_keys")),
        m.stores.agg(F.count(F.lit(1)).alias("src_stores")),
        v("v_dim_product").agg(F.count(F.lit(1)).alias("view_products"),
                               F.count_distinct("product_id").alias("product_keys")),
        m.products.agg(F.count(F.lit(1)).alias("src_products")),
        v("v_dim_customer").agg(F.count(F.lit(1)).alias("view_customers"),
                                F.count_distinct("customer_id").alias("customer_keys")),
        m.customers.agg(F.count(F.lit(1)).alias("src_customers")),
        cal.agg(F.count(F.lit(1)).alias("cal_rows"),
                (F.datediff(F.max("calendar_date"), F.min("calendar_date")) + 1).alias("cal_span")),
        v("v_executive_kpis").agg(F.count(F.lit(1)).alias("kpi_rows"), F.max("net_sales_eur").alias("kpi_net")),
        v("v_daily_sales").agg(F.count(F.lit(1)).alias("view_daily"),
                               F.coalesce(F.sum("net_sales_eur"), F.lit(0)).alias("daily_net")),
        m.daily_sales().agg(F.count(F.lit(1)).alias("src_daily")),
        v("v_store_performance").agg(F.count(F.lit(1)).alias("view_storeperf")),
        v("v_product_performance").agg(F.count(F.lit(1)).alias("view_prodperf")),
        v("v_customer_ltv").agg(F.count(F.lit(1)).alias("view_ltv")),
        v("v_returns_analysis").agg(F.count(F.lit(1)).alias("view_ra")),
        m.return_analysis().agg(F.count(F.lit(1)).alias("src_ra")),
        v("v_hourly_traffic").agg(F.count(F.lit(1)).alias("view_hourly")),
        m.hourly_traffic().agg(F.count(F.lit(1)).alias("src_hourly")),
        v("v_data_quality_summary").agg(
            F.count(F.lit(1)).alias("check_rows"),
            F.count_if((c("severity") == "CRITICAL") & (c("status") == "FAIL")).alias("critical_failures")),
    ])
    pairs = [
        ("sales_row_count", "src_sales", "view_sales"), ("returns_row_count", "src_returns", "view_returns"),
        ("store_row_count", "src_stores", "view_stores"), ("product_row_count", "src_products", "view_products"),
        ("customer_row_count", "src_customers", "view_customers"), ("daily_sales_row_count", "src_daily", "view_daily"),
        ("store_performance_row_count", "src_stores", "view_storeperf"),
        ("product_performance_row_count", "src_products", "view_prodperf"),
        ("customer_ltv_row_count", "src_customers", "view_ltv"),
        ("returns_analysis_row_count", "src_ra", "view_ra"), ("hourly_traffic_row_count", "src_hourly", "view_hourly"),
        ("sales_unique_key", "view_sales", "sales_keys"), ("sales_key_not_null", "view_sales", "sales_nonnull"),
        ("returns_unique_key", "view_returns", "return_keys"), ("store_unique_key", "view_stores", "store_keys"),
        ("product_unique_key", "view_products", "product_keys"),
        ("customer_unique_key", "view_customers", "customer_keys"),
        ("calendar_complete", "cal_span", "cal_rows"),
        ("sales_revenue_match", "src_net", "view_net"), ("daily_revenue_match", "src_net", "daily_net"),
        ("kpi_revenue_match", "src_net", "kpi_net"),
    ]
    rows = []
    for name, exp, act in pairs:
        ok = F.abs(c(act).cast("decimal(24,4)") - c(exp).cast("decimal(24,4)")) <= F.lit(tolerance)
        rows.append(_row(name, c(exp), c(act), ok))
    rows.append(_row("kpi_single_row", F.lit(1), c("kpi_rows"), c("kpi_rows") == 1))
    rows.append(_row("check_summary_complete", F.lit(EXPECTED_CHECKS), c("check_rows"),
                     (c("check_rows") == EXPECTED_CHECKS) & (c("critical_failures") == 0)))
    return unpivot_rows(metrics, rows)


def _row(name: str, expected, actual, ok) -> list:
    return [F.lit(name).alias("check_name"), expected.cast("decimal(24,4)").alias("expected"),
            actual.cast("decimal(24,4)").alias("actual"),
            F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise("FAIL").alias("status")]

