"""Gold marts over trusted facts: baskets, daily sales, stores, products, customers, returns, traffic.

Sales and returns are always aggregated separately to the mart's grain and joined afterwards,
so returns never multiply sales. Global orderings run as windows only over bounded dimensions (stores,
products); the customer ranking, which grows with the data, uses the range-partitioned
global row number instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config
from tillflow.functions.values import pct, sha256_hex
from tillflow.operators.ranking import global_row_number

M20 = "decimal(20,2)"


def _money(c: Column) -> Column:
    return F.round(c, 2).cast(M20)


def _zero(c: str, typ: str = M20) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(typ)).alias(c)


def _distinct(c: str | Column) -> Column:
    """Number of distinct values in small groups. count_distinct would copy every row for each such column."""
    return F.size(F.collect_set(c)).cast("long")


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attaches a one-row aggregate to every row through a broadcast equi-join on a constant."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")


# Baskets ---------------------------------------------------------------------------------

def basket_analysis(fact_sales: DataFrame) -> DataFrame:
    return basket_measures(basket_totals(fact_sales))


def basket_totals(fact_sales: DataFrame) -> DataFrame:
    """One row per basket with what has to be gathered from its lines."""
    c = F.col
    return fact_sales.groupBy("basket_id").agg(
        F.max("transaction_id").alias("transaction_id"),
        F.min("order_date").alias("order_date"),
        F.min("order_timestamp").alias("order_timestamp"),
        F.max("store_id").alias("store_id"),
        F.max("store_size_class").alias("store_size_class"),
        F.max("customer_id").alias("customer_id"),
        F.max("customer_type").alias("customer_type"),
        F.bool_or(F.coalesce(c("is_self_checkout"), F.lit(False))).alias("is_self_checkout"),
        F.bool_or(F.coalesce(c("is_promo_period"), F.lit(False))).alias("is_promo_period"),
        F.bool_or(F.coalesce(c("coupon_applied"), F.lit(False))).alias("coupon_applied"),
        F.max("payment_type").alias("payment_type"),
        F.count(F.lit(1)).alias("line_count"),
        _distinct("product_id").alias("distinct_products"),
        _distinct("category").alias("distinct_categories"),
        F.sum("quantity").cast("long").alias("units"),
        _money(F.sum("gross_sales_eur")).alias("gross_sales_eur"),
        _money(F.sum("discount_amount_eur")).alias("discount_amount_eur"),
        _money(F.sum("net_sales_eur")).alias("net_sales_eur"),
        _money(F.sum(F.when(c("is_private_label"), c("net_sales_eur")).otherwise(F.lit(0)))).alias(
            "private_label_sales_eur"),
        F.sum(F.when(c("is_private_label"), c("quantity")).otherwise(F.lit(0))).cast("long").alias(
            "private_label_units"),
        F.max("arrival_delay_days").alias("max_arrival_delay_days"),
    )


def basket_measures(totals: DataFrame) -> DataFrame:
    """Adds what follows from a basket's totals: store key, calendar parts, rates and segments."""
    c = F.col
    n = c("distinct_products")
    net = c("net_sales_eur")
    return totals.select(
        "basket_id", "transaction_id", "order_date",
        F.hour("order_timestamp").alias("order_hour"),
        F.dayofweek("order_date").alias("weekday_number"),
        "store_id", sha256_hex(c("store_id")).alias("store_sk"), "store_size_class", "customer_id", "customer_type",
        "is_self_checkout", "is_promo_period", "coupon_applied", "payment_type",
        "line_count", "distinct_products", "distinct_categories", "units",
        "gross_sales_eur", "discount_amount_eur", "net_sales_eur",
        pct(c("discount_amount_eur"), c("gross_sales_eur")).alias("discount_rate_pct"),
        "private_label_sales_eur", "private_label_units",
        pct(c("private_label_sales_eur"), net).alias("private_label_share_pct"),
        F.round(F.try_divide(net, F.nullif(c("units"), F.lit(0))), 2).cast(M20).alias("revenue_per_unit_eur"),
        F.when(n == 1, "Single-item").when(n.between(2, 5), "Small").when(n.between(6, 12), "Medium")
        .otherwise("Large").alias("basket_size_segment"),
        F.when(net < 10, "Under EUR 10").when(net < 30, "EUR 10-29.99").when(net < 60, "EUR 30-59.99")
        .when(net < 100, "EUR 60-99.99").otherwise("EUR 100+").alias("basket_value_segment"),
        "max_arrival_delay_days",
        F.year("order_date").alias("calendar_year"),
        F.quarter("order_date").alias("calendar_quarter"),
        F.month("order_date").alias("calendar_month"),
    )


BASKET_COLUMNS = [
    "basket_id", "order_date", "order_hour", "weekday_number", "store_id", "customer_id", "customer_type",
    "is_self_checkout", "is_promo_period", "coupon_applied", "line_count", "distinct_products", "units",
    "gross_sales_eur", "discount_amount_eur", "net_sales_eur", "discount_rate_pct", "basket_size_segment",
    "basket_value_segment",
]


# Daily sales -----------------------------------------------------------------------------

def daily_sales(fact_sales: DataFrame) -> DataFrame:
    grain = ["order_date", "store_id", "category", "subcategory"]
    c = F.col
    # A group is one subcategory in one store on one day, so it has few baskets. Each of them is gathered once, with
    # its customer, and all distinct counts are taken from that.
    g = fact_sales.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        _money(F.sum("gross_sales_eur")).alias("gross_sales_eur"),
        _money(F.sum("discount_amount_eur")).alias("discount_amount_eur"),
        _money(F.sum("net_sales_eur")).alias("net_sales_eur"),
        F.collect_set(F.struct("basket_id", "customer_id", "customer_type")).alias("purchases"),
    )

    def among(purchases: Column, field: str) -> Column:
        return F.size(F.array_distinct(F.array_compact(purchases[field]))).cast("long")

    def baskets_of(customer_type: str) -> Column:
        return among(F.filter("purchases", lambda p: p["customer_type"] == customer_type), "basket_id")

    g = g.withColumns({
        "baskets": among(c("purchases"), "basket_id"), "walk_in_baskets": baskets_of("Walk-in"),
        "member_baskets": baskets_of("Loyalty Member"), "nonmember_baskets": baskets_of("Registered Non-member"),
        "customers": among(c("purchases"), "customer_id"),
    })
    return g.select(
        *grain, "lines", "units", "gross_sales_eur", "discount_amount_eur", "net_sales_eur", "baskets",
        "walk_in_baskets", "member_baskets", "nonmember_baskets", "customers",
        F.round(F.try_divide(c("net_sales_eur"), F.nullif(c("baskets"), F.lit(0))), 2).cast(M20)
        .alias("revenue_per_basket_eur"),
        F.round(F.try_divide(c("net_sales_eur"), F.nullif(c("units"), F.lit(0))), 2).cast(M20)
        .alias("avg_selling_price_eur"),
        pct(c("discount_amount_eur"), c("gross_sales_eur")).alias("discount_rate_pct"),
    )


# Stores ----------------------------------------------------------------------------------

def store_basket_metrics(baskets: DataFrame) -> DataFrame:
    c = F.col
    return baskets.groupBy("store_id").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count_distinct("order_date").alias("active_days"),
        F.count(F.lit(1)).alias("baskets"),
        F.count_if(c("customer_type") == "Walk-in").alias("walk_in_baskets"),
        F.count_if(c("customer_type") == "Loyalty Member").alias("member_baskets"),
        F.count_if(c("is_self_checkout")).alias("self_checkout_baskets"),
        F.count_if(c("is_promo_period")).alias("promo_baskets"),
        F.count_if(c("coupon_applied")).alias("coupon_baskets"),
        F.sum("units").cast("long").alias("units"),
        _money(F.sum("net_sales_eur")).alias("net_sales_eur"),
        _money(F.avg("net_sales_eur")).alias("avg_basket_eur"),
        F.percentile_approx("net_sales_eur", 0.5).cast(M20).alias("median_basket_eur"),
    )


STORE_BASKET_COLUMNS = [
    "store_id", "first_date", "last_date", "active_days", "baskets", "walk_in_baskets", "member_baskets",
    "self_checkout_baskets", "promo_baskets", "coupon_baskets", "net_sales_eur", "avg_basket_eur",
    "median_basket_eur",
]


def return_metrics(fact_returns: DataFrame, key: str) -> DataFrame:
    """Trusted return events, units, refunds, returned baskets and mean days per key."""
    return fact_returns.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("return_quantity").cast("long").alias("units"),
        _money(F.sum("refund_amount_eur")).alias("refund_amount_eur"),
        F.count_distinct("original_basket_id").alias("returned_baskets"),
        _money(F.avg("days_to_return")).alias("avg_days_to_return"),
    )


def customer_return_metrics(fact_returns: DataFrame) -> DataFrame:
    return return_metrics(fact_returns.filter(F.col("customer_id").isNotNull()), "customer_id")


def store_performance(stores: DataFrame, baskets: DataFrame, fact_returns: DataFrame,
                      cfg: Config = DEFAULT) -> DataFrame:
    sb = store_basket_metrics(baskets)
    sr = return_metrics(fact_returns, "store_id").select(
        "store_id", F.col("refund_amount_eur").alias("refund_amount_eur"), F.col("units").alias("returned_units"),
        "avg_days_to_return")
    base = (
        stores.select("store_id", "terminal_count")
        .join(sb, on="store_id", how="left")
        .join(sr, on="store_id", how="left")
    )
    c = F.col
    z = base.select(
        "store_id", "first_date", "terminal_count",
        _zero("baskets", "bigint"), _zero("units", "bigint"), _zero("net_sales_eur"),
        _zero("refund_amount_eur"), _zero("returned_units", "bigint"),
        _zero("walk_in_baskets", "bigint"), _zero("self_checkout_baskets", "bigint"),
        "avg_days_to_return",
    )
    order_rev = Window.orderBy(c("net_sales_eur").desc(), c("store_id").asc())
    order_bsk = Window.orderBy(c("baskets").desc(), c("store_id").asc())
    return z.select(
        "store_id", "first_date", "baskets", "units", "net_sales_eur", "refund_amount_eur", "returned_units",
        _money(c("net_sales_eur") - c("refund_amount_eur")).alias("retained_sales_eur"),
        pct(c("walk_in_baskets"), c("baskets")).alias("walk_in_share_pct"),
        pct(c("self_checkout_baskets"), c("baskets")).alias("self_checkout_share_pct"),
        pct(c("refund_amount_eur"), c("net_sales_eur")).alias("refund_rate_pct"),
        pct(c("returned_units"), c("units")).alias("returned_unit_rate_pct"),
        c("avg_days_to_return").cast(M20).alias("avg_days_to_return"),
        F.round(F.try_divide(c("net_sales_eur"), F.nullif(c("terminal_count"), F.lit(0))), 2).cast(M20)
        .alias("revenue_per_terminal_eur"),
        F.dense_rank().over(order_rev).cast("int").alias("revenue_rank"),
        F.dense_rank().over(order_bsk).cast("int").alias("basket_rank"),
    )


# Products --------------------------------------------------------------------------------

def product_performance(products: DataFrame, fact_sales: DataFrame, fact_returns: DataFrame,
                        cfg: Config = DEFAULT) -> DataFrame:
    c = F.col
    ps = fact_sales.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        _money(F.sum("net_sales_eur")).alias("net_sales_eur"),
        F.count_distinct("basket_id").alias("product_baskets"),
    )
    pr = fact_returns.groupBy("product_id").agg(
        _money(F.sum("refund_amount_eur")).alias("refund_amount_eur"),
        F.sum("return_quantity").cast("long").alias("returned_units"),
    )
    totals = fact_sales.agg(F.count_distinct("basket_id").alias("_all_baskets"))
    base = (
        products.select("product_id")
        .join(ps, on="product_id", how="left")
        .join(pr, on="product_id", how="left")
        .select("product_id", _zero("units", "bigint"), _zero("net_sales_eur"), _zero("refund_amount_eur"),
                _zero("returned_units", "bigint"), _zero("product_baskets", "bigint"))
    )
    base = with_totals(base, totals)
    everything = Window.partitionBy()
    order = Window.orderBy(c("net_sales_eur").desc(), c("product_id").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        base.withColumn("_total_net", F.sum("net_sales_eur").over(everything))
        .withColumn("_running", F.sum("net_sales_eur").over(running))
        .withColumn("revenue_rank", F.dense_rank().over(order).cast("int"))
    )
    cum = pct(c("_running"), c("_total_net"), 4, "decimal(20,4)")
    return out.select(
        "product_id", "units", "net_sales_eur", "refund_amount_eur", "returned_units", "product_baskets",
        pct(c("product_baskets"), c("_all_baskets"), 4, "decimal(20,4)").alias("basket_penetration_pct"),
        pct(c("refund_amount_eur"), c("net_sales_eur")).alias("refund_rate_pct"),
        pct(c("net_sales_eur"), c("_total_net"), 4, "decimal(20,4)").alias("revenue_share_pct"),
        "revenue_rank",
        cum.alias("cumulative_share_pct"),
        F.when(cum <= 80, "A - Core revenue").when(cum <= 95, "B - Supporting revenue").otherwise("C - Long tail")
        .alias("pareto_class"),
    )


# Customers -------------------------------------------------------------------------------

def customer_ltv(customers: DataFrame, baskets: DataFrame, fact_returns: DataFrame, cfg: Config = DEFAULT,
                 store=None) -> DataFrame:
    c = F.col
    cb = baskets.filter(c("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lifetime_baskets"),
        _money(F.sum("net_sales_eur")).alias("lifetime_sales_eur"),
        F.min("order_date").alias("first_purchase_date"),
        F.max("order_date").alias("last_purchase_date"),
    )
    cr = customer_return_metrics(fact_returns).select("customer_id", "refund_amount_eur")
    ref = baskets.agg(F.max("order_date").alias("_dataset_max_order_date"))
    base = (
        customers.select("customer_id")
        .join(cb, on="customer_id", how="left")
        .join(cr, on="customer_id", how="left")
        .select("customer_id", _zero("lifetime_baskets", "bigint"), _zero("lifetime_sales_eur"),
                _zero("refund_amount_eur"), "first_purchase_date", "last_purchase_date")
    )
    base = with_totals(base, ref)
    base = base.withColumns({
        "retained_value_eur": _money(c("lifetime_sales_eur") - c("refund_amount_eur")),
        "lifetime_days": F.datediff(c("last_purchase_date"), c("first_purchase_date")),
        "recency_days": F.datediff(c("_dataset_max_order_date"), c("last_purchase_date")),
    })
    ranked = global_row_number(
        base, [c("retained_value_eur").desc(), c("lifetime_sales_eur").desc(), c("customer_id").asc()],
        name="ltv_rank", cfg=cfg, store=store, store_name="customer_ltv_numbered" if store else None)
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_totals(ranked, n)
    prank = F.when(c("_n") <= 1, F.lit(0.0)).otherwise((c("ltv_rank") - 1) / (c("_n") - 1)).cast("double")
    ranked = ranked.withColumn("ltv_percent_rank", prank)
    r = c("recency_days")
    p = c("ltv_percent_rank")
    return ranked.select(
        "customer_id", "lifetime_baskets", "lifetime_sales_eur", "refund_amount_eur", "retained_value_eur",
        c("lifetime_days").cast("int").alias("lifetime_days"),
        r.cast("int").alias("recency_days"),
        F.round(c("lifetime_baskets") * 30 / F.greatest(F.coalesce(c("lifetime_days"), F.lit(0)), F.lit(30)), 3)
        .cast("decimal(20,3)").alias("baskets_per_30_days"),
        c("ltv_rank").cast("int").alias("ltv_rank"),
        "ltv_percent_rank",
        F.when(c("ltv_rank") <= 1000, c("ltv_rank")).cast("int").alias("top_1000_rank"),
        F.when(c("lifetime_baskets") == 0, "No Purchase").when(p <= 0.01, "Champion").when(p <= 0.10, "High Value")
        .when(p <= 0.30, "Loyal").when(p <= 0.60, "Developing").otherwise("Low Activity").alias("customer_segment"),
        F.when(c("lifetime_baskets") == 0, "Never Purchased").when(r <= 30, "Active - 30 days")
        .when(r <= 90, "Warm - 31 to 90 days").when(r <= 180, "Cooling - 91 to 180 days")
        .otherwise("At Risk - 181+ days").alias("recency_segment"),
    )


# Returns and traffic ---------------------------------------------------------------------

def return_analysis(fact_returns: DataFrame, products: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    c = F.col
    j = fact_returns.join(products.select("product_id"), on="product_id", how="inner")
    g = j.groupBy("product_id", "reason_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("return_quantity").cast("long").alias("units"),
        _money(F.sum("refund_amount_eur")).alias("refund_amount_eur"),
        _money(F.avg("days_to_return")).alias("avg_days_to_return"),
        F.min("return_date").alias("first_return_date"),
        F.max("return_date").alias("last_return_date"),
    )
    per_product = Window.partitionBy("product_id")
    everything = Window.partitionBy()
    g = (
        g.withColumn("_p_events", F.sum("events").over(per_product))
        .withColumn("_p_refund", F.sum("refund_amount_eur").over(per_product))
        .withColumn("_a_events", F.sum("events").over(everything))
        .withColumn("_a_refund", F.sum("refund_amount_eur").over(everything))
    )
    rank_w = Window.partitionBy("product_id").orderBy(c("events").desc(), c("reason_code").asc())
    return g.select(
        "product_id", "reason_code", "events", "units", "refund_amount_eur", "avg_days_to_return",
        "first_return_date", "last_return_date",
        pct(c("events"), c("_p_events")).alias("product_event_share_pct"),
        pct(c("refund_amount_eur"), c("_p_refund")).alias("product_refund_share_pct"),
        pct(c("events"), c("_a_events"), 4, "decimal(20,4)").alias("all_event_share_pct"),
        pct(c("refund_amount_eur"), c("_a_refund"), 4, "decimal(20,4)").alias("all_refund_share_pct"),
        F.dense_rank().over(rank_w).cast("int").alias("reason_rank"),
    )


def hourly_traffic(baskets: DataFrame, stores: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    c = F.col
    sizes = stores.select("store_id", F.col("size_class").alias("store_size_class_dim"))
    j = baskets.join(sizes, on="store_id", how="left")
    g = j.groupBy("order_hour", "weekday_number", F.col("store_size_class_dim").alias("store_size_class")).agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("units").cast("long").alias("units"),
        _money(F.sum("net_sales_eur")).alias("net_sales_eur"),
        _money(F.avg("net_sales_eur")).alias("avg_basket_eur"),
        F.percentile_approx("net_sales_eur", 0.5).cast(M20).alias("median_basket_eur"),
        F.count_if(c("customer_type") == "Walk-in").alias("walk_in_baskets"),
        F.count_if(c("customer_type") == "Loyalty Member").alias("member_baskets"),
        F.count_if(c("is_self_checkout")).alias("self_checkout_baskets"),
    )
    return g.select(
        "*",
        pct(c("walk_in_baskets"), c("baskets")).alias("walk_in_share_pct"),
        pct(c("self_checkout_baskets"), c("baskets")).alias("self_checkout_share_pct"),
    )
