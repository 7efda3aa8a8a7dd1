"""Quality checks, gates and run audits.

A check is one row: check_name, severity, expected, actual, status, description. Each layer's
metrics are computed with a handful of aggregates (one pass per table), folded into one row
and then unpivoted into check rows, so only these few rows ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config
from tillflow.operators.intervals import overlap_flags
from tillflow.operators.scalars import one_row, union_all, unpivot_rows

D4 = "decimal(20,4)"
RECONCILED_MARTS = ["daily_sales", "basket", "store", "product", "hourly", "identified_customer", "return_refund"]


@dataclass(frozen=True)
class Check:
    name: str
    severity: str  # CRITICAL or WARNING
    actual: str  # a column of the metrics row
    expected: float
    op: str  # 'eq' (|actual - expected| <= tol), 'le', 'ge', 'gt'
    description: str
    tolerance: float = 0.0


def _status(a: Column, chk: Check) -> Column:
    e = F.lit(chk.expected).cast(D4)
    if chk.op == "eq":
        ok = F.abs(a - e) <= F.lit(chk.tolerance).cast(D4)
    elif chk.op == "le":
        ok = a <= e
    elif chk.op == "ge":
        ok = a >= e
    else:
        ok = a > e
    return F.when(F.coalesce(ok, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))


def evaluate(metrics: DataFrame, checks: list[Check]) -> DataFrame:
    rows = []
    for chk in checks:
        a = F.col(chk.actual).cast(D4)
        rows.append([
            F.lit(chk.name).alias("check_name"), F.lit(chk.severity).alias("severity"),
            F.lit(chk.expected).cast(D4).alias("expected"), a.alias("actual"), _status(a, chk).alias("status"),
            F.lit(chk.description).alias("description"),
        ])
    return unpivot_rows(metrics, rows).withColumn("checked_at", F.current_timestamp())


def _dupes(df: DataFrame, *keys: str) -> Column:
    """Rows beyond one for each key. A part of a longer key may be null; a key of one column may not."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys) if len(keys) > 1 else keys[0])


def silver_checks(m, cfg: Config = DEFAULT) -> DataFrame:
    c = F.col
    sales_rec = m.sales_reconciliation().select(c("unrouted_rows").alias("sales_unrouted"))
    ret_rec = m.returns_reconciliation().select(c("unrouted_rows").alias("returns_unrouted"))
    trusted_overlap = overlap_flags(m.prices, "product_id", "effective_from", "effective_to",
                                    tie=["effective_price_eur", "price_version_sk"], name="_ov")
    fs = m.fact_sales
    parts = [
        sales_rec, ret_rec,
        m.stores.agg(_dupes(m.stores, "store_id").alias("store_dupes")),
        m.customers.agg(_dupes(m.customers, "customer_id").alias("customer_dupes")),
        m.products.agg(_dupes(m.products, "product_id").alias("product_dupes")),
        m.terminals.agg(_dupes(m.terminals, "terminal_sk").alias("terminal_dupes")),
        trusted_overlap.agg(F.count_if(c("_ov")).alias("trusted_overlaps")),
        m.price_classified.agg(F.count_if(c("has_overlap")).alias("source_overlaps")),
        fs.agg(
            _dupes(fs, "record_hash").alias("sales_dupes"),
            F.count_if(F.abs(c("unit_price_eur") - c("effective_price_eur")) > F.lit(cfg.price_tolerance_eur))
            .alias("price_mismatches"),
            F.count_if((c("quantity") <= 0) | (c("unit_price_eur") <= 0) | (c("net_sales_eur") < 0))
            .alias("bad_values"),
            F.count_if(c("store_sk").isNull() | c("product_sk").isNull() | c("terminal_sk").isNull()
                       | (c("customer_id").isNotNull() & c("customer_sk").isNull())).alias("unresolved_keys"),
            F.coalesce(F.sum("net_sales_eur"), F.lit(0)).alias("trusted_net"),
        ),
        m.voids_classified.filter(c("is_trusted")).agg(
            F.count_if((c("quantity") != 0) | (c("net_revenue_eur") != 0) | (c("discount_pct") != 0))
            .alias("nonzero_voids")),
        m.fact_returns.agg(
            _dupes(m.fact_returns, "return_id").alias("return_dupes"),
            F.count_if(c("cumulative_return_quantity") > c("sold_quantity")).alias("over_returns"),
        ),
    ]
    metrics = one_row(parts)
    checks = [
        Check("transaction_routing_reconciliation", "CRITICAL", "sales_unrouted", 0, "eq",
              "Every accepted Bronze sales line lands in exactly one Silver route"),
        Check("return_routing_reconciliation", "CRITICAL", "returns_unrouted", 0, "eq",
              "Every accepted Bronze return lands in exactly one Silver route"),
        Check("dim_store_unique_key", "CRITICAL", "store_dupes", 0, "eq", "store_id is unique"),
        Check("dim_customer_unique_key", "CRITICAL", "customer_dupes", 0, "eq", "customer_id is unique"),
        Check("dim_product_unique_key", "CRITICAL", "product_dupes", 0, "eq", "product_id is unique"),
        Check("dim_terminal_unique_key", "CRITICAL", "terminal_dupes", 0, "eq", "terminal key is unique"),
        Check("trusted_scd2_no_overlaps", "CRITICAL", "trusted_overlaps", 0, "eq",
              "Trusted price versions of a product never share a day"),
        Check("source_scd2_overlap_rows", "WARNING", "source_overlaps", 0, "eq",
              "Landed price versions that overlap another version"),
        Check("fact_sales_unique_line_key", "CRITICAL", "sales_dupes", 0, "eq", "One trusted line per record hash"),
        Check("fact_sales_scd2_price_match", "CRITICAL", "price_mismatches", 0, "eq",
              "Trusted lines are priced within tolerance of their effective version"),
        Check("fact_sales_positive_business_values", "CRITICAL", "bad_values", 0, "eq",
              "Trusted lines have positive quantity and price and non-negative net"),
        Check("fact_sales_foreign_keys_resolved", "CRITICAL", "unresolved_keys", 0, "eq",
              "Trusted lines resolve store, product, terminal and identified customer"),
        Check("fact_voids_zero_values", "CRITICAL", "nonzero_voids", 0, "eq", "Trusted voids carry no value"),
        Check("fact_returns_unique_return_id", "CRITICAL", "return_dupes", 0, "eq", "One trusted row per return id"),
        Check("fact_returns_within_original_sale", "CRITICAL", "over_returns", 0, "eq",
              "Trusted returns never exceed the quantity sold"),
        Check("trusted_sales_revenue_nonzero", "WARNING", "trusted_net", 0, "gt", "Trusted revenue is positive"),
    ]
    return evaluate(metrics, checks)


def revenue_reconciliation(m, tol: float = 0.02) -> DataFrame:
    """Mart totals against Silver totals, one row per check."""
    c = F.col
    fs = m.fact_sales
    fr = m.fact_returns

    def total(df: DataFrame, col: str, alias: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast(D4).alias(alias))

    parts = [
        total(fs, "net_sales_eur", "silver_net"),
        total(fs.filter(c("customer_id").isNotNull()), "net_sales_eur", "silver_identified_net"),
        total(fr, "refund_amount_eur", "silver_refunds"),
        total(m.daily_sales(), "net_sales_eur", "daily_sales"),
        total(m.baskets, "net_sales_eur", "basket"),
        total(m.store_performance(), "net_sales_eur", "store"),
        total(m.product_performance(), "net_sales_eur", "product"),
        total(m.hourly_traffic(), "net_sales_eur", "hourly"),
        total(m.customer_ltv, "lifetime_sales_eur", "identified_customer"),
        total(m.return_analysis(), "refund_amount_eur", "return_refund"),
    ]
    metrics = one_row(parts)
    pairs = [("daily_sales", "silver_net"), ("basket", "silver_net"), ("store", "silver_net"),
             ("product", "silver_net"), ("hourly", "silver_net"), ("identified_customer", "silver_identified_net"),
             ("return_refund", "silver_refunds")]
    rows = []
    for name, expected in pairs:
        diff = c(name) - c(expected)
        rows.append([
            F.lit(name).alias("check_name"), c(expected).cast(D4).alias("expected"), c(name).cast(D4).alias("actual"),
            diff.cast(D4).alias("difference"),
            F.when(F.abs(diff) <= F.lit(tol), "PASS").otherwise("FAIL").alias("status"),
        ])
    return unpivot_rows(metrics, rows)


def gold_checks(m, cfg: Config = DEFAULT) -> DataFrame:
    c = F.col
    ds, sp, pp, ra, ht = m.daily_sales(), m.store_performance(), m.product_performance(), m.return_analysis(), \
        m.hourly_traffic()
    ltv, bk = m.customer_ltv, m.baskets
    rec = revenue_reconciliation(m)
    rec_row = rec.groupBy().pivot("check_name", RECONCILED_MARTS).agg(F.first(F.abs(c("difference"))))
    fr = m.fact_returns
    share = ra.groupBy("product_id").agg(F.sum("product_event_share_pct").alias("_s"))
    parts = [
        ds.agg(_dupes(ds, "order_date", "store_id", "category", "subcategory").alias("g_daily")),
        sp.agg(_dupes(sp, "store_id").alias("g_store")),
        pp.agg(_dupes(pp, "product_id").alias("g_product"),
               F.coalesce(F.sum("refund_amount_eur"), F.lit(0)).alias("pp_refunds")),
        ltv.agg(_dupes(ltv, "customer_id").alias("g_customer"),
                F.count_if(c("top_1000_rank").isNotNull()).alias("top_rows"),
                F.coalesce(F.max("top_1000_rank"), F.lit(0)).alias("top_max"),
                F.least(F.count(F.lit(1)), F.lit(1000)).alias("top_due"),
                F.count_if(c("lifetime_sales_eur") < 0).alias("neg_ltv"),
                (F.count(F.lit(1)) - F.count_distinct("ltv_rank")).alias("rank_dupes")),
        bk.agg(_dupes(bk, "basket_id").alias("g_basket"),
               F.count_if((c("net_sales_eur") < 0) | (c("units") < 0) | (c("gross_sales_eur") < 0)
                          | (c("discount_amount_eur") < 0)).alias("neg_baskets")),
        ra.agg(_dupes(ra, "product_id", "reason_code").alias("g_return"),
               F.coalesce(F.sum("refund_amount_eur"), F.lit(0)).alias("ra_refunds"),
               F.coalesce(F.sum("units"), F.lit(0)).alias("ra_units")),
        ht.agg(_dupes(ht, "order_hour", "weekday_number", "store_size_class").alias("g_hourly")),
        fr.agg(F.coalesce(F.sum("refund_amount_eur"), F.lit(0)).alias("fr_refunds"),
               F.coalesce(F.sum("return_quantity"), F.lit(0)).alias("fr_units")),
        share.agg(F.count_if(F.abs(c("_s") - 100) > 0.10).alias("bad_shares")),
        rec_row,
        m.fact_sales.agg(F.coalesce(F.sum("net_sales_eur"), F.lit(0)).alias("gold_net")),
    ]
    marts = {"daily": ds, "store": sp, "product": pp, "hourly": ht}
    parts += [df.agg(F.count_if(c("net_sales_eur") < 0).alias(f"neg_{name}")) for name, df in marts.items()]
    parts.append(ra.agg(F.count_if((c("refund_amount_eur") < 0) | (c("units") < 0)).alias("neg_returns")))
    negative = [c(f"neg_{name}") for name in (*marts, "baskets", "ltv", "returns")]
    metrics = one_row(parts).withColumns({
        "neg_values": sum(negative[1:], negative[0]),
        "product_refund_diff": F.abs(c("pp_refunds") - c("fr_refunds")),
        "reason_refund_diff": F.abs(c("ra_refunds") - c("fr_refunds")),
        "reason_unit_diff": F.abs(c("ra_units") - c("fr_units")),
        "top_gap": F.abs(c("top_max") - c("top_due")) + F.abs(c("top_rows") - c("top_due")),
    })
    tol = float(cfg.revenue_tolerance_eur)
    checks = [
        Check("daily_sales_unique_grain", "CRITICAL", "g_daily", 0, "eq", "One row per date, store and category"),
        Check("store_performance_unique_grain", "CRITICAL", "g_store", 0, "eq", "One row per store"),
        Check("product_performance_unique_grain", "CRITICAL", "g_product", 0, "eq", "One row per product"),
        Check("customer_ltv_unique_grain", "CRITICAL", "g_customer", 0, "eq", "One row per customer"),
        Check("basket_analysis_unique_grain", "CRITICAL", "g_basket", 0, "eq", "One row per basket"),
        Check("return_analysis_unique_grain", "CRITICAL", "g_return", 0, "eq", "One row per product and reason"),
        Check("hourly_traffic_unique_grain", "CRITICAL", "g_hourly", 0, "eq", "One row per hour, weekday, size"),
        Check("daily_sales_revenue_reconciliation", "CRITICAL", "daily_sales", 0, "le", "Daily net equals Silver",
              tol),
        Check("basket_revenue_reconciliation", "CRITICAL", "basket", 0, "le", "Basket net equals Silver"),
        Check("store_revenue_reconciliation", "CRITICAL", "store", 0, "le", "Store net equals Silver"),
        Check("product_revenue_reconciliation", "CRITICAL", "product", 0, "le", "Product net equals Silver"),
        Check("hourly_revenue_reconciliation", "CRITICAL", "hourly", 0, "le", "Hourly net equals Silver"),
        Check("identified_customer_revenue_reconciliation", "CRITICAL", "identified_customer", 0, "le",
              "Customer lifetime sales equal identified Silver net"),
        Check("product_refund_reconciliation", "CRITICAL", "product_refund_diff", 0, "le",
              "Product refunds equal trusted refunds"),
        Check("return_reason_refund_reconciliation", "CRITICAL", "reason_refund_diff", 0, "le",
              "Reason refunds equal trusted refunds"),
        Check("return_reason_unit_reconciliation", "CRITICAL", "reason_unit_diff", 0, "eq",
              "Reason units equal trusted units exactly"),
        Check("gold_non_negative_values", "CRITICAL", "neg_values", 0, "eq", "Money and units are negative in no mart"),
        Check("customer_top_1000_rank", "CRITICAL", "top_gap", 0, "eq", "The first 1000 customers, or all if fewer, are ranked without gaps"),
        Check("customer_rank_unique", "CRITICAL", "rank_dupes", 0, "eq", "Customer ranks never tie"),
        Check("return_reason_shares", "WARNING", "bad_shares", 0, "eq", "Event shares per product sum to 100"),
        Check("gold_has_positive_sales", "WARNING", "gold_net", 0, "gt", "Gold has positive sales"),
    ]
    # Reconciliation checks compare an absolute difference with the tolerance.
    fixed = [Check(k.name, k.severity, k.actual, tol, "le", k.description) if k.op == "le" else k for k in checks]
    return evaluate(metrics, fixed)


def gate(checks: DataFrame, layer: str) -> DataFrame:
    """One row: failed critical, failed warning and total checks; FAIL blocks publishing."""
    c = F.col
    return checks.agg(
        F.count_if((c("severity") == "CRITICAL") & (c("status") == "FAIL")).alias("failed_critical"),
        F.count_if((c("severity") == "WARNING") & (c("status") == "FAIL")).alias("failed_warning"),
        F.count(F.lit(1)).alias("total_checks"),
    ).select(F.lit(layer).alias("layer"), "*",
             F.when(c("failed_critical") == 0, "PASS").otherwise("FAIL").alias("gate_status"))


def gates(m) -> list[tuple]:
    """Both gates as rows of gate(). Gold is neither built nor checked unless Silver passes."""
    silver = tuple(gate(silver_checks(m), "silver").first())
    if silver[-1] != "PASS":
        return [silver, ("gold", None, None, None, "NOT_RUN")]
    return [silver, tuple(gate(gold_checks(m), "gold").first())]


def gates_pass(rows: list[tuple]) -> bool:
    return all(row[-1] == "PASS" for row in rows)


def run_validation(m, expected_end_date: str = "2025-12-31") -> DataFrame:
    c = F.col
    end = F.lit(expected_end_date).cast("date")
    # The last non-Sunday on or before the expected end date.
    last_trading = F.when(F.dayofweek(end) == 1, F.date_sub(end, 1)).otherwise(end)
    parts = [
        m.sales_reconciliation().select(c("unrouted_rows").alias("sales_unrouted")),
        m.returns_reconciliation().select(c("unrouted_rows").alias("returns_unrouted")),
        m.fact_sales.agg(F.count(F.lit(1)).alias("sales_rows"), F.max("order_date").alias("latest")),
    ]
    metrics = one_row(parts).withColumn("freshness", F.datediff(last_trading, c("latest")).cast("long"))
    def row(name: str, actual: Column, ok: Column) -> list[Column]:
        return [F.lit(name).alias("check_name"), actual.cast("long").alias("actual"),
                F.when(F.coalesce(ok, F.lit(False)), "PASS").otherwise("FAIL").alias("status")]

    return unpivot_rows(metrics, [
        row("sales_routing", c("sales_unrouted"), c("sales_unrouted") == 0),
        row("return_routing", c("returns_unrouted"), c("returns_unrouted") == 0),
        row("sales_not_empty", c("sales_rows"), c("sales_rows") > 0),
        row("freshness", c("freshness"), c("freshness") <= 0),
    ])
