"""Declared all-string schemas of the six landed inputs, in field order, plus lineage.

Every business column arrives as text, exactly as a CSV field; typing happens in Bronze so a
bad value becomes a reason code rather than a read failure.
"""

from __future__ import annotations

from pyspark.sql import types as T

SALES_COLUMNS = (
    "transaction_id", "basket_id", "batch_id", "source_system", "record_hash", "order_date",
    "order_time", "ingestion_date", "sales_channel", "order_status", "store_id", "customer_id",
    "membership_active", "loyalty_points_earned", "coupon_applied", "coupon_code", "product_id",
    "is_private_label", "brand", "quantity", "unit_price_eur", "discount_pct",
    "transaction_currency", "net_revenue_eur", "payment_type", "pos_terminal_id", "terminal_type",
    "is_self_checkout", "cashier_id", "promo_week_id", "is_promo_period", "data_quality_flag",
)

RETURN_COLUMNS = (
    "return_id", "original_transaction_id", "original_basket_id", "return_date", "return_time",
    "store_id", "customer_id", "product_id", "original_quantity", "return_quantity",
    "original_unit_price_eur", "original_discount_pct", "net_unit_price_eur", "refund_amount_eur",
    "reason_code", "cashier_id", "ingestion_date",
)

STORE_COLUMNS = (
    "store_id", "city", "district", "postal_code", "street", "region", "country_code",
    "country_name", "size_class", "terminal_count", "source_system", "opening_hours", "currency",
)

CUSTOMER_COLUMNS = ("customer_id", "age", "gender_code", "is_member", "loyalty_card_id")

PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "subcategory", "default_brand",
    "is_private_label_eligible", "price_min_eur", "price_max_eur", "unit", "seasonal_months", "vat_rate",
)

PRICE_COLUMNS = (
    "product_id", "product_name", "category", "subcategory", "default_brand",
    "effective_price_eur", "effective_from", "effective_to", "is_promo_price", "unit", "vat_rate",
)

LINEAGE_FIELDS = (
    T.StructField("_rescued_data", T.StringType()),
    T.StructField("_source_file_path", T.StringType()),
    T.StructField("_source_file_name", T.StringType()),
)
FILE_SIZE = T.StructField("_source_file_size", T.LongType())
FILE_TIME = T.StructField("_source_file_modified_at", T.TimestampNTZType())


def text_schema(columns: tuple[str, ...]) -> T.StructType:
    """The business columns alone, all strings: the header contract of a landed CSV file."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def landed_schema(columns: tuple[str, ...], fact: bool) -> T.StructType:
    """Business columns plus the reader lineage carried by landed tables."""
    fields = list(text_schema(columns).fields) + list(LINEAGE_FIELDS)
    if fact:
        fields.append(FILE_SIZE)
    fields.append(FILE_TIME)
    return T.StructType(fields)


SALES_SCHEMA = landed_schema(SALES_COLUMNS, fact=True)
RETURNS_SCHEMA = landed_schema(RETURN_COLUMNS, fact=True)
STORES_SCHEMA = landed_schema(STORE_COLUMNS, fact=False)
CUSTOMERS_SCHEMA = landed_schema(CUSTOMER_COLUMNS, fact=False)
PRODUCTS_SCHEMA = landed_schema(PRODUCT_COLUMNS, fact=False)
PRICES_SCHEMA = landed_schema(PRICE_COLUMNS, fact=False)
