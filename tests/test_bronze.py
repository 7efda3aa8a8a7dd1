from pyspark.sql import functions as F

from tillflow.functions.parsing import flag, parse_int, parse_timestamp
from tillflow.sources.schemas import SALES_COLUMNS


def _sales_row(**over):
    base = dict(
        transaction_id="T1", basket_id="B1", batch_id="X", source_system="SAP_POS",
        record_hash="a" * 32, order_date="2025-03-03", order_time="10:00:00", ingestion_date="2025-03-03",
        sales_channel="IN_STORE", order_status="Completed", store_id="ST0001", customer_id="C1",
        membership_active="true", loyalty_points_earned="1", coupon_applied="false", coupon_code=None,
        product_id="P1", is_private_label="false", brand="Acme", quantity="2", unit_price_eur="1.50",
        discount_pct="0.00", transaction_currency="EUR", net_revenue_eur="3.00", payment_type="Card",
        pos_terminal_id="ST0001-K01", terminal_type="CASHIER", is_self_checkout="false", cashier_id="E1",
        promo_week_id="PW2025-10", is_promo_period="false", data_quality_flag="OK",
    )
    base.update(over)
    row = [base[c] for c in SALES_COLUMNS] + [None, "landing/f.csv", "f.csv", 10, None]
    return tuple(row)


def test_lenient_flags_numbers_and_times(spark):
    df = spark.createDataFrame([(" TRUE ", "1.5", "25:00:00"), ("0", "3", "10:00:00"), ("yes", "x", "10:00")],
                               "f string, q string, t string")
    rows = df.select(flag("f").alias("f"), parse_int("q").alias("q"),
                     parse_timestamp(F.lit("2025-01-02"), F.col("t")).isNull().alias("bad_ts")).collect()
    assert [r.f for r in rows] == [True, False, None]
    assert [r.q for r in rows] == [None, 3, None]
    assert [r.bad_ts for r in rows] == [True, False, True]
