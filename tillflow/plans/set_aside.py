"""What the refresh keeps out of the trusted tables, for the people who correct the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans import returns as R
from tillflow.plans import sales as S
from tillflow.plans.bronze import accepted


def _conflicting(rows: DataFrame, conformed: DataFrame, source: str, key: str, reason: str) -> DataFrame:
    """All rows of master records that were delivered with more than one profile."""
    return accepted(rows).join(conformed.filter("distinct_profiles > 1"), key, "left_semi").select(
        F.lit(source).alias("source_name"), F.col(key).alias("record_key"), F.lit(reason).alias("reason"),
        F.col("_source_file_name").alias("source_file_name"), F.lit(None).cast("date").alias("ingestion_date"),
        F.lit(None).cast("int").alias("copy_rank"), F.lit(None).cast("string").alias("survivor_file_name"))


def _routed(rows: DataFrame, source: str, key: str, payloads: str, conflict: str, retry: str) -> DataFrame:
    """Rows whose key was used for different payloads, and all copies of a row but the one that stays."""
    clash = F.col(payloads) > 1
    return rows.filter(clash | (F.col("retry_rank") > 1)).select(
        F.lit(source).alias("source_name"), F.col(key).alias("record_key"),
        F.when(clash, conflict).otherwise(retry).alias("reason"), F.col("_source_file_name").alias("source_file_name"),
        "ingestion_date", F.when(~clash, F.col("retry_rank")).cast("int").alias("copy_rank"),
        F.when(~clash, F.col("survivor_file_name")).alias("survivor_file_name"))


def set_aside_log(m) -> DataFrame:
    """Every accepted source row that is set aside before classification, with its reason and survivor."""
    return (_conflicting(m.bronze_stores, m.store_conformance, "stores", "store_id", "CONFLICTING_STORE_PROFILE")
            .unionByName(_conflicting(m.bronze_products, m.product_conformance, "products", "product_id",
                                      "CONFLICTING_PRODUCT_PROFILE"))
            .unionByName(_routed(m.sales_routed, "sales", "record_hash", "hash_payloads",
                                 "RECORD_HASH_REUSED_WITH_DIFFERENT_PAYLOAD", "EXACT_POS_RETRY"))
            .unionByName(_routed(m.returns_routed, "returns", "return_id", "id_payloads",
                                 "RETURN_ID_REUSED_WITH_DIFFERENT_PAYLOAD", "EXACT_RETURN_RETRY")))


def sales_review(classified: DataFrame) -> DataFrame:
    """Completed lines kept out of trusted sales, with every reason."""
    price = F.when(F.col("prices") == 1, F.col("effective_price_eur")).cast("decimal(10,2)")
    return S.fact_sales_review(classified).select(
        "record_hash", "basket_id", "store_id", "product_id", "order_date", "net_revenue_eur",
        price.alias("effective_price_eur"), "review_reasons")


def void_review(classified: DataFrame) -> DataFrame:
    """Voided lines kept out of the trusted voids, with every reason."""
    return classified.filter(~F.col("is_trusted")).select(
        "record_hash", "basket_id", "store_id", "product_id", "order_date", "quantity", "discount_pct", "net_revenue_eur",
        "review_reasons")


def price_version_review(classified: DataFrame) -> DataFrame:
    """Price versions with any doubt about them, and whether it keeps them out of the trusted history."""
    return classified.filter("review_reasons <> ''").select(
        "product_id", "effective_from", "effective_to", "effective_price_eur", "is_promo_price", "review_reasons",
        (~F.col("is_trusted")).alias("is_excluded"))


def return_review(classified: DataFrame) -> DataFrame:
    """Returns kept out of trusted returns, with every reason and the sale they claim."""
    return R.fact_returns_review(classified).select(
        "return_id", "original_basket_id", "product_id", "return_date", "return_quantity", "refund_amount_eur",
        "sold_quantity", "sale_net_eur", "review_reasons")
