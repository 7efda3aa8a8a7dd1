import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.plans import marts as M
from tillflow.sources.tables import TableStore

D = dt.date


def test_line_economics_example(spark):
    df = spark.createDataFrame([(Decimal("2.49"), 3, Decimal("6.72"), Decimal("0.0700"))],
                               "p decimal(10,2), q int, net decimal(14,2), vat decimal(5,4)")
    ex = F.col("net") / (F.lit(1) + F.col("vat"))
    r = df.select(F.round(F.col("p") * F.col("q"), 2).alias("gross"),
                  F.round(F.col("p") * F.col("q") - F.col("net"), 2).alias("disc"),
                  F.round(ex, 2).alias("ex"), F.round(F.col("net") - ex, 2).alias("vat_amt")).first()
    assert (r.gross, r.disc, r.ex, r.vat_amt) == (Decimal("7.47"), Decimal("0.75"), Decimal("6.28"), Decimal("0.44"))


def _returns(spark, rows):
    schema = ("return_id string, original_transaction_id string, original_basket_id string, product_id string, "
              "return_date date, return_timestamp timestamp, store_id string, customer_id string, "
              "original_quantity int, return_quantity int, original_unit_price_eur decimal(10,2), "
              "original_discount_pct decimal(5,2), net_unit_price_eur decimal(10,2), refund_amount_eur decimal(14,2), "
              "reason_code string, cashier_id string, ingestion_date date, warning_codes string")
    return spark.createDataFrame(rows, schema)


def _sale(spark, sold=3):
    return spark.createDataFrame(
        [("B1", "P1", "T1", D(2025, 3, 3), "S1", None, sold, Decimal("2.00"), Decimal("0.00"),
          Decimal(f"{2 * sold}.00"), Decimal("2.0000"), 1)],
        "basket_id string, product_id string, transaction_id string, order_date date, store_id string, "
        "customer_id string, sold_quantity bigint, unit_price_eur decimal(10,2), discount_pct decimal(5,2), "
        "net_sales_eur decimal(20,2), net_unit_price_eur decimal(20,4), sale_lines bigint")


def _ret(rid, day, qty, cashier="E1"):
    ts = dt.datetime(2025, 3, day, 10, 0, 0)
    return (rid, "T1", "B1", "P1", D(2025, 3, day), ts, "S1", None, 3, qty, Decimal("2.00"), Decimal("0.00"),
            Decimal("2.00"), Decimal(f"{2 * qty}.00"), "Damaged", cashier, D(2025, 3, day), "")


def _products(spark, revenues):
    products = spark.createDataFrame([(f"P{i}",) for i in range(len(revenues))], "product_id string")
    sales = spark.createDataFrame(
        [(f"P{i}", f"B{i}", 1, Decimal(str(v))) for i, v in enumerate(revenues)],
        "product_id string, basket_id string, quantity int, net_sales_eur decimal(14,2)")
    returns = spark.createDataFrame([], "product_id string, refund_amount_eur decimal(14,2), return_quantity int")
    return M.product_performance(products, sales, returns)


def test_pareto_classes(spark):
    got = [r.pareto_class[0] for r in _products(spark, [80, 15, 5]).orderBy("revenue_rank").collect()]
    assert got == ["A", "B", "C"]
    got = [r.pareto_class[0] for r in _products(spark, [90, 10]).orderBy("revenue_rank").collect()]
    assert got == ["B", "C"]


def test_median_basket_does_not_interpolate(spark):
    baskets = spark.createDataFrame(
        [(f"B{i}", "S1", D(2025, 3, 3), "Walk-in", False, False, False, i, Decimal(i)) for i in (1, 2, 3, 4)],
        "basket_id string, store_id string, order_date date, customer_type string, is_self_checkout boolean, "
        "is_promo_period boolean, coupon_applied boolean, units int, net_sales_eur decimal(20,2)")
    assert M.store_basket_metrics(baskets).first().median_basket_eur == Decimal("2.00")


def test_distinct_counts_copy_no_rows(spark):
    day = D(2025, 3, 3)
    rows = [("B1", "P1", "Walk-in", None), ("B1", "P2", "Walk-in", None), ("B2", "P1", "Loyalty Member", "C1"), ("B3", "P1", "Loyalty Member", "C1")]
    sales = spark.createDataFrame(rows, "basket_id string, product_id string, customer_type string, customer_id string").withColumns(
        {"order_date": F.lit(day), "order_timestamp": F.lit(day).cast("timestamp"), "quantity": F.lit(1), "arrival_delay_days": F.lit(0),
         **{c: F.lit("x") for c in ("transaction_id", "store_id", "store_sk", "store_size_class", "payment_type", "category", "subcategory")},
         **{c: F.lit(False) for c in ("is_self_checkout", "is_promo_period", "coupon_applied", "is_private_label")},
         **{c: F.lit(Decimal("2.00")) for c in ("gross_sales_eur", "discount_amount_eur", "net_sales_eur")}})
    daily, baskets = M.daily_sales(sales), M.basket_analysis(sales)
    r = daily.first()
    assert (r.lines, r.baskets, r.walk_in_baskets, r.member_baskets, r.nonmember_baskets, r.customers) == (4, 3, 1, 2, 0, 1)
    assert {(b.basket_id, b.distinct_products, b.distinct_categories) for b in baskets.collect()} == {("B1", 2, 1), ("B2", 1, 1), ("B3", 1, 1)}
    assert not any("Expand" in mart._jdf.queryExecution().executedPlan().toString() for mart in (daily, baskets))


def _two_baskets(spark):
    rows = [("B1", "P1", D(2025, 3, 3), "C1"), ("B1", "P2", D(2025, 3, 3), "C1"), ("B2", "P1", D(2025, 4, 1), "C1")]
    return spark.createDataFrame(rows, "basket_id string, product_id string, order_date date, customer_id string").withColumns(
        {"order_timestamp": F.col("order_date").cast("timestamp"), "quantity": F.lit(1), "arrival_delay_days": F.lit(0),
         "customer_type": F.lit("Loyalty Member"),
         **{c: F.lit("x") for c in ("transaction_id", "store_id", "store_size_class", "payment_type", "category", "subcategory")},
         **{c: F.lit(False) for c in ("is_self_checkout", "is_promo_period", "coupon_applied", "is_private_label")},
         **{c: F.lit(Decimal("2.00")) for c in ("gross_sales_eur", "discount_amount_eur", "net_sales_eur")}})


def test_cohorts_need_no_basket_table(spark, monkeypatch):
    monkeypatch.setattr(jobs, "_m", lambda *_: SimpleNamespace(fact_sales=_two_baskets(spark)))
    found = jobs.customer_cohort_retention(spark, "anywhere").orderBy("months_since").collect()
    assert [(r.cohort_month, r.active_customers, r.baskets, r.net_sales_eur) for r in found] == [
        ("2025-03", 1, 1, Decimal("4.00")), ("2025-03", 1, 1, Decimal("2.00"))]


def test_daily_sales_gather_each_basket_once(spark):
    daily = M.daily_sales(_two_baskets(spark))
    assert [(r.baskets, r.member_baskets, r.walk_in_baskets, r.customers) for r in daily.collect()] == [(1, 1, 0, 1)] * 2
    assert daily._jdf.queryExecution().analyzed().toString().count("collect_set(") == 1


def test_baskets_are_moved_without_what_follows_from_them(spark):
    totals = M.basket_totals(_two_baskets(spark))
    table = TableStore(spark).put("finished_baskets", totals, cluster_by=["order_date"], finish=M.basket_measures)
    assert table.columns == M.basket_measures(totals).columns and "store_sk" not in totals.columns
    assert table.exceptAll(M.basket_analysis(_two_baskets(spark))).isEmpty() and table.count() == 2
