"""Named jobs: each takes (spark, folder of landed tables) and returns a DataFrame.

They share one refresh per Spark application and folder (`Medallion.for_folder`), so the
Bronze and Silver tables a job needs are built and written once, then read by every job.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import DEFAULT
from tillflow.plans import audits as A
from tillflow.plans import controls as C
from tillflow.plans import dimensions as D
from tillflow.plans import insights as N
from tillflow.plans import kpis as K
from tillflow.plans import marts as M
from tillflow.plans import quality as Q
from tillflow.plans import reporting as V
from tillflow.plans import returns as R
from tillflow.plans import run_tables as T
from tillflow.plans import sales as S
from tillflow.plans import set_aside as X
from tillflow.plans.medallion import Medallion
from tillflow.sources import landing as L
from tillflow.sources.tables import checkpoint_root
from tillflow.streaming import ingest as I


def _m(spark: SparkSession, folder: str) -> Medallion:
    return Medallion.for_folder(spark, folder)


# Audits of landed feeds ----------------------------------------------------------------------

def foreign_key_audit(spark, folder):
    m = _m(spark, folder)
    return A.foreign_key_audit(m.raw.pos_lines, m.raw.pos_returns, m.raw.store_master, m.raw.product_master)


def opening_hours_audit(spark, folder):
    m = _m(spark, folder)
    return A.opening_hours_audit(m.raw.pos_lines, m.stores)


def quality_flag_mix_audit(spark, folder):
    return A.quality_flag_mix_audit(_m(spark, folder).raw.pos_lines)


def walk_in_rate_audit(spark, folder):
    return A.walk_in_rate_audit(_m(spark, folder).raw.pos_lines)


def loyalty_card_audit(spark, folder):
    return A.loyalty_card_audit(_m(spark, folder).raw.customer_master)


def retry_partner_audit(spark, folder):
    return A.retry_partner_audit(_m(spark, folder).raw.pos_lines)


def product_attribute_audit(spark, folder):
    m = _m(spark, folder)
    return A.product_attribute_audit(m.raw.pos_lines, m.stores)


def refund_integrity_audit(spark, folder):
    return A.refund_integrity_audit(_m(spark, folder).raw.pos_returns)


def landing_batch_audit(spark, folder):
    m = _m(spark, folder)
    return A.landing_batch_audit(m.raw.pos_lines, m.raw.store_master, m.raw.product_master)


def price_coverage_audit(spark, folder):
    m = _m(spark, folder)
    return A.price_coverage_audit(m.products, m.price_versions)


def table_digest_compare(spark, folder):
    """Whether typing the landed sales lines once more leaves the same table as the refresh did, and where not."""
    again = Medallion(spark, folder, materialize=False)  # it is only compared, so it needn't be written
    return A.table_digest_compare(_m(spark, folder).bronze_sales, again.bronze_sales, "record_hash")


def store_source_consistency(spark, folder):
    m = _m(spark, folder)
    return A.store_source_consistency(m.raw.pos_lines, m.stores)


# Bronze -------------------------------------------------------------------------------------

SALES_INGEST_COLUMNS = ["transaction_id", "basket_id", "record_hash", "order_date", "order_timestamp",
                        "ingestion_date", "store_id", "customer_id", "product_id", "quantity", "unit_price_eur",
                        "discount_pct", "net_revenue_eur", "membership_active", "status", "error_codes",
                        "warning_codes"]
RETURNS_INGEST_COLUMNS = ["return_id", "original_basket_id", "product_id", "return_date", "return_quantity",
                          "net_unit_price_eur", "refund_amount_eur", "reason_code", "ingestion_date", "status",
                          "error_codes", "warning_codes"]


def _stream_folder(spark, folder, name: str) -> str:
    """The same folder for the same landing in every run, so that a stream resumes where it ended."""
    landing = hashlib.sha256(os.path.normpath(folder).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "streams", f"{name}-{landing}")


def _stream_bronze(spark, folder, kind: str, table: str, columns: list[str]) -> DataFrame:
    out_root = _stream_folder(spark, folder, kind)
    I.ingest(spark, os.path.join(folder, f"{table}.parquet"), out_root, kind)
    return I.read_bronze_output(spark, out_root).select(*columns)


def bronze_sales_ingest(spark, folder):
    return _stream_bronze(spark, folder, "sales", "pos_lines", SALES_INGEST_COLUMNS)


def bronze_returns_ingest(spark, folder):
    return _stream_bronze(spark, folder, "returns", "pos_returns", RETURNS_INGEST_COLUMNS)


def bronze_stores(spark, folder):
    return _m(spark, folder).bronze_stores.select(
        "store_id", "city", "country_code", "size_class", "terminal_count", "currency", "opening_hours", "status",
        "reason_codes")


def bronze_customers(spark, folder):
    return _m(spark, folder).bronze_customers.select(
        "customer_id", "age", "gender_code", "is_member", "loyalty_card_id", "status")


def bronze_products(spark, folder):
    return _m(spark, folder).bronze_products.select(
        "product_id", "product_name", "default_brand", "price_min_eur", "price_max_eur", "vat_rate", "status")


def bronze_price_versions(spark, folder):
    return _m(spark, folder).bronze_prices.select(
        "product_id", "effective_price_eur", "effective_from", "effective_to", "is_promo_price", "vat_rate", "status")


def bronze_quality_summary(spark, folder):
    return _m(spark, folder).bronze_quality_summary()


# Landing ------------------------------------------------------------------------------------

def landed_batch_publish(spark, folder):
    m = _m(spark, folder)
    landing_root = m.store.path("landing")
    batch_id = L.make_batch_id({"source": os.path.abspath(folder), "tables": ["pos_lines", "pos_returns"]})
    return L.publish_batch(spark, m.raw.pos_lines, m.raw.pos_returns, landing_root, batch_id, m.raw.price_versions)


def batch_manifest(spark, folder):
    return A.batch_manifest(_m(spark, folder).raw.pos_lines)


def batch_period_overlap(spark, folder):
    return A.batch_period_overlap(_m(spark, folder).raw.pos_lines)


def daily_arrival_monitor(spark, folder):
    out_root = _stream_folder(spark, folder, "arrivals")
    query = I.start_arrival_monitor(spark, os.path.join(folder, "pos_lines.parquet"), out_root)
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out_root, "daily_arrivals")).select(
        "ingestion_date", "store_id", "rows", "quarantined", "late", "retries",
        F.col("max_delay_days").cast("int").alias("max_delay_days"))


# Dimensions ---------------------------------------------------------------------------------

def store_dimension(spark, folder):
    return _m(spark, folder).stores.select(
        "store_id", "store_sk", "city", "region", "country_code", "size_class", "terminal_count", "source_system",
        "opening_hours", "currency", "source_rows")


def customer_dimension(spark, folder):
    return _m(spark, folder).customers.select(
        "customer_id", "customer_sk", "age", "age_group", "age_status", "gender_code", "is_member", "loyalty_card_id")


def customer_review(spark, folder):
    return D.customer_review(_m(spark, folder).customer_conformance)


def product_dimension(spark, folder):
    return _m(spark, folder).products.select(
        "product_id", "product_sk", "product_name", "category", "subcategory", "default_brand",
        "is_private_label_eligible", "mid_price_eur", "price_band", "unit", "vat_rate")


def price_history_scd2(spark, folder):
    return _m(spark, folder).prices.select(
        "product_id", "effective_from", "effective_to", "effective_price_eur", "is_promo_price", "vat_rate",
        "duplicate_count", "has_gap_before")


def price_interval_overlaps(spark, folder):
    return A.price_interval_overlaps(_m(spark, folder).price_versions)


def terminal_dimension(spark, folder):
    return _m(spark, folder).terminals.select(
        "store_id", "pos_terminal_id", "terminal_sk", "terminal_type", "is_self_checkout", "first_order_date",
        "last_order_date", "lines")


def dimension_quality_summary(spark, folder):
    return _m(spark, folder).dimension_quality_summary()


# Silver sales and returns -------------------------------------------------------------------

def sales_retry_dedup(spark, folder):
    return S.retry_dedup(_m(spark, folder).sales_routed)


def record_hash_conflicts(spark, folder):
    return S.record_hash_conflicts(_m(spark, folder).sales_routed)


def transaction_context_conflicts(spark, folder):
    return _m(spark, folder).transaction_conflicts


def basket_context_conflicts(spark, folder):
    return _m(spark, folder).basket_conflicts


def basket_product_conflicts(spark, folder):
    return _m(spark, folder).basket_product_conflicts


def trusted_sales(spark, folder):
    return _m(spark, folder).fact_sales.select(*S.TRUSTED_SALES_COLUMNS)


def voided_lines(spark, folder):
    return S.trusted_voids(_m(spark, folder).voids_classified)


def price_asof_lookup(spark, folder):
    return _m(spark, folder).price_asof()


def sales_routing_reconciliation(spark, folder):
    return _m(spark, folder).sales_reconciliation()


def return_retry_dedup(spark, folder):
    return R.return_retry_dedup(_m(spark, folder).returns_routed)


def return_id_conflicts(spark, folder):
    return R.return_id_conflicts(_m(spark, folder).returns_routed)


def original_sale_lines(spark, folder):
    return _m(spark, folder).original_sales


def trusted_returns(spark, folder):
    return _m(spark, folder).fact_returns.select(*R.TRUSTED_RETURN_COLUMNS)


def return_routing_reconciliation(spark, folder):
    return _m(spark, folder).returns_reconciliation()


def review_reason_histogram(spark, folder):
    m = _m(spark, folder)
    return A.review_reason_histogram({
        "sales": S.fact_sales_review(m.sales_classified),
        "voids": m.voids_classified.filter(~F.col("is_trusted")),
        "returns": R.fact_returns_review(m.returns_classified),
        "price_versions": D.price_history_review(m.price_classified),
    })


def set_aside_log(spark, folder):
    return X.set_aside_log(_m(spark, folder))


def sales_review(spark, folder):
    return X.sales_review(_m(spark, folder).sales_classified)


def return_review(spark, folder):
    return X.return_review(_m(spark, folder).returns_classified)


def void_review(spark, folder):
    return X.void_review(_m(spark, folder).voids_classified)


def price_version_review(spark, folder):
    return X.price_version_review(_m(spark, folder).price_classified)


# Planning -----------------------------------------------------------------------------------

def basket_affinity(spark, folder):
    return N.basket_affinity(_m(spark, folder).fact_sales)


def customer_cohort_retention(spark, folder):
    """Reads three columns of the baskets, so it gathers these only and doesn't wait for the whole table to be written."""
    return N.cohort_retention(M.basket_analysis(_m(spark, folder).fact_sales))


def promotion_uplift(spark, folder):
    m = _m(spark, folder)
    return N.promotion_uplift(m.fact_sales, m.prices)


def demand_forecast(spark, folder):
    return N.demand_forecast(_m(spark, folder).fact_sales)


# Gold ---------------------------------------------------------------------------------------

def basket_analysis(spark, folder):
    return _m(spark, folder).baskets.select(*M.BASKET_COLUMNS)


def daily_sales(spark, folder):
    return _m(spark, folder).daily_sales()


def store_basket_metrics(spark, folder):
    return _m(spark, folder).store_basket_metrics().select(*M.STORE_BASKET_COLUMNS)


def store_performance(spark, folder):
    return _m(spark, folder).store_performance()


def product_performance(spark, folder):
    return _m(spark, folder).product_performance()


def customer_ltv(spark, folder):
    return _m(spark, folder).customer_ltv


def return_analysis(spark, folder):
    return _m(spark, folder).return_analysis()


def hourly_traffic(spark, folder):
    return _m(spark, folder).hourly_traffic()


def customer_return_metrics(spark, folder):
    return _m(spark, folder).customer_return_metrics()


# Quality ------------------------------------------------------------------------------------

def silver_quality_checks(spark, folder):
    return Q.silver_checks(_m(spark, folder))


def gold_quality_checks(spark, folder):
    return Q.gold_checks(_m(spark, folder))


def quality_gate(spark, folder):
    m = _m(spark, folder)
    return Q.gate(Q.silver_checks(m), "silver").unionByName(Q.gate(Q.gold_checks(m), "gold"))


def gold_revenue_reconciliation(spark, folder):
    return Q.revenue_reconciliation(_m(spark, folder))


def run_validation(spark, folder):
    return Q.run_validation(_m(spark, folder))


def retry_trace(spark, folder):
    m = _m(spark, folder)
    return A.retry_trace(m.sales_routed, m.sales_classified, m.voids_classified)


def financial_audit(spark, folder):
    m = _m(spark, folder)
    return A.financial_audit(m.fact_sales, m.fact_returns, m.original_sales)


def lateness_profile(spark, folder):
    m = _m(spark, folder)
    return A.lateness_profile(m.fact_sales, m.fact_returns)


def mart_audit(spark, folder):
    return A.mart_audit(_m(spark, folder))


def late_arrival_restatement(spark, folder):
    return A.late_arrival_restatement(_m(spark, folder).fact_sales)


# Reporting ----------------------------------------------------------------------------------

def sales_reporting_view(spark, folder):
    return V.sales_view(_m(spark, folder).fact_sales)


def returns_reporting_view(spark, folder):
    return V.returns_view(_m(spark, folder).fact_returns)


def calendar_dimension(spark, folder):
    m = _m(spark, folder)
    return V.calendar(m.fact_sales, m.fact_returns)


def customer_reporting_view(spark, folder):
    return V.customer_view(_m(spark, folder).customers)


def executive_kpis(spark, folder):
    m = _m(spark, folder)
    return V.executive_kpis(m.fact_sales, m.fact_returns)


def quality_summary_view(spark, folder):
    m = _m(spark, folder)
    return V.quality_summary_view(Q.silver_checks(m), Q.gold_checks(m))


def reporting_builders(m: Medallion) -> dict:
    return {
        "v_fact_sales": lambda: V.sales_view(m.fact_sales),
        "v_fact_returns": lambda: V.returns_view(m.fact_returns),
        "v_dim_date": lambda: V.calendar(m.fact_sales, m.fact_returns),
        "v_dim_store": lambda: V.store_view(m.stores),
        "v_dim_product": lambda: V.product_view(m.products),
        "v_dim_customer": lambda: V.customer_view(m.customers),
        "v_executive_kpis": lambda: V.executive_kpis(m.fact_sales, m.fact_returns),
        "v_daily_sales": m.daily_sales,
        "v_store_performance": m.store_performance,
        "v_product_performance": m.product_performance,
        "v_customer_ltv": lambda: m.customer_ltv,
        "v_returns_analysis": m.return_analysis,
        "v_hourly_traffic": m.hourly_traffic,
        "v_data_quality_summary": lambda: V.quality_summary_view(Q.silver_checks(m), Q.gold_checks(m)),
    }


def publish_reporting_views(spark, folder):
    """Creates or replaces the reporting views, unless a quality gate fails."""
    m = _m(spark, folder)
    return V.publish_views(spark, reporting_builders(m)) if Q.gates_pass(Q.gates(m)) else V.withheld_views(spark)


def reporting_validation(spark, folder):
    from tillflow.plans.validation import reporting_checks
    m = _m(spark, folder)
    return reporting_checks({name: build() for name, build in reporting_builders(m).items()}, m)


def review_folder(spark, folder) -> str:
    """Where the refreshes of a landing leave their reviews, logs and metrics."""
    return _stream_folder(spark, folder, "reviews")


def medallion_refresh(spark, folder):
    """The whole refresh with both gates: Silver is checked before Gold is built, and Gold
    before the reporting views are published. Reviews, logs and metrics are written whatever the gates
    say (see run_tables). Later jobs of the application read its tables.
    Returns the gate rows, how many views were published, and whether the run is valid: both
    gates pass and so does every check of run_validation."""
    m = Medallion.renewed(spark, folder)
    T.publish_run(spark, T.run_tables(m), review_folder(spark, folder), m.store.run_id)
    gates, published, valid = Q.gates(m), 0, False
    if Q.gates_pass(gates):
        published = V.publish_views(spark, reporting_builders(m)).filter("status = 'CREATED'").count()
        valid = Q.run_validation(m).filter("status = 'FAIL'").isEmpty()
    out = spark.createDataFrame(gates, "layer string, failed_critical long, failed_warning long, total_checks long, "
                                       "gate_status string")
    return out.withColumns({"published_views": F.lit(published), "run_valid": F.lit(valid)})


# Dashboard measures -------------------------------------------------------------------------

def sales_kpis_by_group(spark, folder):
    return K.sales_kpis_by_category_month(_m(spark, folder).fact_sales)


def return_kpis_by_group(spark, folder):
    m = _m(spark, folder)
    return K.return_kpis_by_store_month(m.fact_sales, m.fact_returns)


def revenue_splits(spark, folder):
    return K.revenue_splits(_m(spark, folder).fact_sales)


def revenue_month_over_month(spark, folder):
    m = _m(spark, folder)
    return K.month_over_month(m.fact_sales, V.calendar(m.fact_sales, m.fact_returns))


def revenue_year_to_date(spark, folder):
    m = _m(spark, folder)
    return K.year_to_date(m.fact_sales, V.calendar(m.fact_sales, m.fact_returns), m.stores)


def store_revenue_rank_ties(spark, folder, start_date=None, end_date=None):
    m = _m(spark, folder)
    return K.revenue_rank_ties(m.fact_sales, m.stores, "store_id", start_date, end_date)


def top_ten_products(spark, folder):
    m = _m(spark, folder)
    return K.top_ten(m.fact_sales, m.products, DEFAULT)


def customer_value_kpis(spark, folder):
    return K.customer_value(_m(spark, folder).customer_ltv)


def returns_calendar_rollup(spark, folder):
    return K.returns_rollup(_m(spark, folder).fact_returns)


def dashboard_cuts(spark, folder):
    m = _m(spark, folder)
    return K.dashboard_cuts(m.fact_sales, m.fact_returns, m.customer_ltv)


# Controls -----------------------------------------------------------------------------------

def vat_report(spark, folder):
    m = _m(spark, folder)
    return C.vat_report(m.fact_sales, m.fact_returns, m.products)


def cashier_exceptions(spark, folder):
    m = _m(spark, folder)
    return C.cashier_exceptions(m.sales_survivors, R.return_survivors(m.returns_routed))


def store_delivery_gaps(spark, folder):
    m = _m(spark, folder)
    return C.store_delivery_gaps(m.sales_survivors, m.stores)


def out_of_shelf_gaps(spark, folder):
    return N.out_of_shelf_gaps(_m(spark, folder).fact_sales)


def price_elasticity(spark, folder):
    m = _m(spark, folder)
    return N.price_elasticity(m.fact_sales, m.prices, m.products)
