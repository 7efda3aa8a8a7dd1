"""Controls on small hand-worked tables."""

import datetime as dt
from decimal import Decimal

import pytest

from tillflow.plans import audits as A
from tillflow.plans import controls as C

D, E = dt.date, Decimal


def test_vat_is_rounded_per_line_and_refunds_count_when_returned(spark):
    sales = spark.createDataFrame([(D(2025, 1, 31), "P1", E("1.00")), (D(2025, 1, 2), "P1", E("1.00")), (D(2025, 1, 2), "P2", E("11.90")),
                                   (D(2025, 1, 2), "P3", E("5.00"))], "order_date date, product_id string, net_sales_eur decimal(14,2)")
    returns = spark.createDataFrame([(D(2025, 2, 1), "P1", E("1.00"))], "return_date date, product_id string, refund_amount_eur decimal(14,2)")
    products = spark.createDataFrame([("P1", E("0.07")), ("P2", E("0.19")), ("P3", None)], "product_id string, vat_rate decimal(5,4)")
    got = {(r.year_month, r.vat_rate): tuple(r)[2:] for r in C.vat_report(sales, returns, products).collect()}
    assert got == {  # 1.00 holds 0.0654 of VAT, so two lines owe 0.14 and not 0.13
        ("2025-01", E("0.0700")): (E("2.00"), E("0.14"), 0, 0, E("0.14")),
        ("2025-01", E("0.1900")): (E("11.90"), E("1.90"), 0, 0, E("1.90")),
        ("2025-01", None): (E("5.00"), None, 0, None, None),
        ("2025-02", E("0.0700")): (0, 0, E("1.00"), E("0.07"), E("-0.07"))}


def test_cashiers_against_their_store(spark):
    lines = [("S1", who, "Voided" if i < voids else "Completed") for who, voids in (("A", 30), ("B", 2)) for i in range(100)]
    lines = spark.createDataFrame([*lines, ("S1", None, "Voided"), ("S1", "A", "Open")], "store_id string, cashier_id string, order_status string")
    returns = spark.createDataFrame([("S1", "B", E("2.50")), ("S1", "B", None), ("S2", "Z", E("1.00")), ("S2", None, E("9.00"))],
                                    "store_id string, cashier_id string, refund_amount_eur decimal(12,2)")
    got = {r.cashier_id: r for r in C.cashier_exceptions(lines, returns).collect()}
    assert tuple(got["A"])[2:8] == (100, 30, 0, 0, 16.0, 1.0) and got["A"].void_score == pytest.approx(3.5) and got["A"].is_exception
    assert tuple(got["B"])[2:6] == (100, 2, 2, E("2.50")) and got["B"].return_score == pytest.approx(1.0) and not got["B"].is_exception
    assert tuple(got["Z"])[2:] == (0, 0, 1, E("1.00"), None, None, None, None, False)


def test_missing_and_low_deliveries(spark):
    mondays = [D(2025, 3, 3) + dt.timedelta(7 * i) for i in range(7)]
    counts = {"S1": [4, 6, 8, 10, 0, 2, 9], "S2": [1] * 7, "S9": [5] * 7}
    rows = [(s, day) for s, many in counts.items() for day, n in zip(mondays, many) for _ in range(n)] + [("S1", D(2025, 3, 9))]
    lines = spark.createDataFrame(rows, "store_id string, order_date date")
    found = C.store_delivery_gaps(lines, spark.createDataFrame([("S1",), ("S2",)], "store_id string"))
    got = [tuple(r)[1:] for r in found.filter("store_id = 'S1'").orderBy("order_date").collect()]
    assert got == [*((d, n, None, "NO_HISTORY") for d, n in zip(mondays, [4, 6, 8, 10])), (mondays[4], 0, 7.0, "MISSING"),
                   (mondays[5], 2, 6.0, "LOW"), (mondays[6], 9, 5.0, "OK")]
    assert found.count() == 14 and C.store_delivery_gaps(lines.limit(0), lines).count() == 0


def test_lines_on_a_closed_day_are_outside_opening_hours(spark):
    stores = spark.createDataFrame([("S1", '{"monday": "08:00-20:00", "tuesday": "8", "sunday": "closed"}')], "store_id string, opening_hours string")
    lines = spark.createDataFrame([("S1", "2025-03-02", "10:00:00"), ("S1", "2025-03-03", "10:00:00"), ("S1", "2025-03-03", "20:00:00"),
                                   ("S1", "2025-03-04", "10:00:00"), ("S1", "2025-03-05", "10:00:00")],
                                  "store_id string, order_date string, order_time string")
    assert [r[:] for r in A.opening_hours_audit(lines, stores).collect()] == [("S1", 5, 1, 4)]
