"""Controls for finance, loss prevention and data delivery: VAT owed, unusual cashiers and missing till files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
#: Earlier days of the same weekday that a store's delivery is compared with, and how many of them it takes.
USUAL_DAYS, LEAST_DAYS = 8, 4
#: Share of the usual lines below which a delivery counts as low.
LOW = 0.5
#: Standard deviations above the expected number from which a cashier stands out.
EXCEPTION_SCORE = 3


def vat_report(sales: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """VAT owed per month and rate. Amounts include VAT; it is rounded on each line and each return, as on receipts."""
    none = F.lit(0).cast("decimal(14,2)")
    moved = sales.select(F.col("order_date").alias("day"), "product_id", F.col("net_sales_eur").alias("sold"), none.alias("refund")).union(
        returns.select("return_date", "product_id", none, "refund_amount_eur"))
    rated = moved.join(products.select("product_id", "vat_rate"), "product_id", "left")

    def vat(amount: str) -> Column:
        return F.round(F.col(amount) - F.col(amount) / (1 + F.col("vat_rate")), 2)

    sums = {"sales_eur": F.col("sold"), "sales_vat_eur": vat("sold"), "refund_eur": F.col("refund"), "refund_vat_eur": vat("refund")}
    return (rated.groupBy(F.date_format("day", "yyyy-MM").alias("year_month"), F.col("vat_rate").cast("decimal(5,4)").alias("vat_rate"))
            .agg(*[F.sum(amount).cast(MONEY).alias(name) for name, amount in sums.items()])
            .withColumn("vat_due_eur", (F.col("sales_vat_eur") - F.col("refund_vat_eur")).cast(MONEY)))


def cashier_exceptions(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Voids and returns of each cashier against what the store's average gives for as many lines.

    The score is the excess in standard deviations of a count that comes about by chance.
    """
    none = F.lit(0).cast("long")
    till = lines.filter("cashier_id is not null and order_status in ('Completed', 'Voided')").select(
        "store_id", "cashier_id", F.lit(1).cast("long").alias("lines"),
        (F.col("order_status") == "Voided").cast("long").alias("void_lines"), none.alias("returns"),
        F.lit(0).cast(MONEY).alias("refund_eur"))
    desk = returns.filter("cashier_id is not null").select(
        "store_id", "cashier_id", none, none, F.lit(1).cast("long"), F.coalesce("refund_amount_eur", F.lit(0)).cast(MONEY))
    counts = ["lines", "void_lines", "returns"]
    people = till.union(desk).groupBy("store_id", "cashier_id").agg(
        *[F.sum(n).alias(n) for n in counts], F.sum("refund_eur").cast(MONEY).alias("refund_eur"))
    store = Window.partitionBy("store_id")  # one row per cashier

    def expected(what: str) -> Column:
        return F.col("lines") * F.try_divide(F.sum(what).over(store), F.sum("lines").over(store))

    def score(what: str, expectation: str) -> Column:
        return F.try_divide(F.col(what) - F.col(expectation), F.sqrt(expectation))

    scored = people.withColumns({"expected_voids": expected("void_lines"), "expected_returns": expected("returns")}).withColumns(
        {"void_score": score("void_lines", "expected_voids"), "return_score": score("returns", "expected_returns")})
    return scored.withColumn("is_exception", F.coalesce(F.greatest("void_score", "return_score") > EXCEPTION_SCORE, F.lit(False)))


def store_delivery_gaps(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines that each store delivered per trading day, against the median of earlier days of the same weekday."""
    daily = (lines.filter(F.dayofweek("order_date") != 1).join(stores.select("store_id"), "store_id", "left_semi")
             .groupBy("store_id", "order_date").agg(F.count("*").alias("lines")))
    # From here on there is at most one row for each store and day.
    last = F.max(F.max("order_date")).over(Window.partitionBy(F.lit(1)))
    days = daily.groupBy("store_id").agg(F.min("order_date").alias("first"), last.alias("last")).select(
        "store_id", F.explode(F.sequence("first", "last")).alias("order_date"))
    days = days.join(daily.select("order_date").distinct(), "order_date", "left_semi").join(
        daily, ["store_id", "order_date"], "left").na.fill(0, ["lines"])
    earlier = Window.partitionBy("store_id", F.dayofweek("order_date")).orderBy("order_date").rowsBetween(-USUAL_DAYS, -1)
    days = days.withColumn("past", F.array_sort(F.collect_list("lines").over(earlier)))
    many = F.size("past")
    middle = (F.get("past", F.floor((many - 1) / 2).cast("int")) + F.get("past", F.floor(many / 2).cast("int"))) / 2
    usual = F.col("usual_lines")
    return days.withColumn("usual_lines", F.when(many >= LEAST_DAYS, middle)).select(
        "store_id", "order_date", "lines", "usual_lines",
        F.when(usual.isNull(), "NO_HISTORY").when((F.col("lines") == 0) & (usual > 0), "MISSING")
        .when((F.col("lines") > 0) & (F.col("lines") < LOW * usual), "LOW").otherwise("OK").alias("status"))
