"""Silver dimensions: one trusted row per natural key, effective-dated prices and tills.

A key delivered with two or more distinct profiles is excluded and reviewed: the latest
snapshot does not win. Each conformance is one grouped aggregate on the key (one shuffle,
combined map-side), never a join of the key statistics back onto the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config
from tillflow.functions.rules import codes
from tillflow.functions.values import brand_alias, sha256_hex, sha256_of
from tillflow.operators.intervals import overlap_flags
from tillflow.operators.joins import left_join_nullable_key
from tillflow.operators.scalars import stack_counts
from tillflow.plans.bronze import accepted

STORE_ATTRS = ["city", "district", "postal_code", "street", "region", "country_code", "country_name",
               "size_class", "terminal_count", "source_system", "opening_hours", "currency"]
CUSTOMER_ATTRS = ["age", "gender_code", "is_member", "loyalty_card_id"]
PRODUCT_ATTRS = ["product_name", "category", "subcategory", "default_brand", "is_private_label_eligible",
                 "price_min_eur", "price_max_eur", "unit", "seasonal_months", "vat_rate"]
PRICE_ATTRS = ["product_id", "product_name", "category", "subcategory", "default_brand", "effective_price_eur",
               "effective_from", "effective_to", "is_promo_price", "unit", "vat_rate"]


def _conform(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per key: rows, sorted distinct profile hashes and the profile (exact when there is one)."""
    hashed = df.withColumn("profile_hash", sha256_of(*[F.col(a) for a in attrs]))
    return hashed.groupBy(key).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.array_sort(F.collect_set("profile_hash")).alias("profile_hashes"),
        F.min(F.struct(*[F.col(a) for a in attrs])).alias("_profile"),
        F.max("_source_file_modified_at").alias("latest_source_file_modified_at"),
    ).withColumn("distinct_profiles", F.size("profile_hashes"))


def _trusted(conformed: DataFrame, key: str) -> DataFrame:
    return conformed.filter(F.col("distinct_profiles") == 1).select(key, "_profile.*", "source_rows")


def _review(conformed: DataFrame, key: str, reason: str) -> DataFrame:
    return conformed.filter(F.col("distinct_profiles") > 1).select(
        key, "source_rows", "distinct_profiles", F.col("profile_hashes").alias("conflicting_profile_hashes"),
        F.lit(reason).alias("review_reason"), "latest_source_file_modified_at",
    )


# Stores ---------------------------------------------------------------------------------

def store_conformance(bronze_stores: DataFrame) -> DataFrame:
    return _conform(accepted(bronze_stores), "store_id", STORE_ATTRS)


def store_dimension(conformed: DataFrame) -> DataFrame:
    return _trusted(conformed, "store_id").withColumn("store_sk", sha256_hex(F.col("store_id")))


def store_review(conformed: DataFrame) -> DataFrame:
    return _review(conformed, "store_id", "CONFLICTING_STORE_PROFILE")


# Customers ------------------------------------------------------------------------------

def customer_conformance(bronze_customers: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per customer: profile statistics plus whether any of its rows shows each issue."""
    acc = accepted(bronze_customers)
    card_owners = (
        acc.filter(F.col("loyalty_card_id").isNotNull())
        .groupBy("loyalty_card_id").agg(F.count_distinct("customer_id").alias("card_customers"))
    )
    rows = left_join_nullable_key(acc, card_owners, "loyalty_card_id", "customer_id")
    age = F.col("age")
    hashed = rows.withColumn("profile_hash", sha256_of(*[F.col(a) for a in CUSTOMER_ATTRS]))
    return hashed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.array_sort(F.collect_set("profile_hash")).alias("profile_hashes"),
        F.min(F.struct(*[F.col(a) for a in CUSTOMER_ATTRS])).alias("_profile"),
        F.bool_or(age.isNull()).alias("age_missing"),
        F.bool_or((age < cfg.analytical_age_min) | (age > cfg.analytical_age_max)).alias("age_out_of_range"),
        F.bool_or(F.col("is_member") & F.col("loyalty_card_id").isNull()).alias("member_without_card"),
        F.bool_or(~F.col("is_member") & F.col("loyalty_card_id").isNotNull()).alias("non_member_with_card"),
        F.bool_or(F.coalesce(F.col("card_customers") > 1, F.lit(False))).alias("duplicate_card"),
        F.max("_source_file_modified_at").alias("latest_source_file_modified_at"),
    ).withColumn("distinct_profiles", F.size("profile_hashes"))


def _age_group(age: Column) -> Column:
    return (
        F.when(age.isNull(), "Unknown")
        .when(age <= 24, "18-24").when(age <= 34, "25-34").when(age <= 49, "35-49")
        .when(age <= 64, "50-64").otherwise("65+")
    )


def customer_dimension(conformed: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    t = _trusted(conformed, "customer_id")
    src_age = F.col("age")
    in_range = src_age.between(cfg.analytical_age_min, cfg.analytical_age_max)
    clean_age = F.when(in_range, src_age)
    g = F.col("gender_code")
    gender = (
        F.when(F.upper(g).isin("M", "F", "D"), F.upper(g))
        .when(F.lower(g) == "divers", F.lit("D"))
        .otherwise(F.lit("U"))
    )
    return t.select(
        "customer_id",
        sha256_hex(F.col("customer_id")).alias("customer_sk"),
        clean_age.cast("int").alias("age"),
        _age_group(clean_age).alias("age_group"),
        F.when(src_age.isNull(), "MISSING").when(~in_range, "INVALID").otherwise("VALID").alias("age_status"),
        gender.alias("gender_code"),
        "is_member",
        "loyalty_card_id",
        F.col("age").alias("source_age"),
        "source_rows",
    )


def customer_review(conformed: DataFrame) -> DataFrame:
    c = F.col
    reasons = F.concat_ws(
        "|",
        F.when(c("distinct_profiles") > 1, F.lit("CONFLICTING_CUSTOMER_PROFILE")),
        F.when(c("age_missing"), F.lit("AGE_MISSING")),
        F.when(c("age_out_of_range"), F.lit("AGE_OUT_OF_ANALYTICAL_RANGE")),
        F.when(c("member_without_card"), F.lit("MEMBER_WITHOUT_LOYALTY_CARD")),
        F.when(c("non_member_with_card"), F.lit("NON_MEMBER_WITH_LOYALTY_CARD")),
        F.when(c("duplicate_card"), F.lit("DUPLICATE_LOYALTY_CARD")),
    )
    return (
        conformed.select("customer_id", reasons.alias("review_reasons"),
                         (c("distinct_profiles") > 1).alias("is_excluded"))
        .filter(c("review_reasons") != "")
    )


# Products -------------------------------------------------------------------------------

def product_conformance(bronze_products: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    rows = accepted(bronze_products).withColumn("default_brand", brand_alias(F.col("default_brand"), cfg))
    return _conform(rows, "product_id", PRODUCT_ATTRS)


def product_dimension(conformed: DataFrame) -> DataFrame:
    t = _trusted(conformed, "product_id")
    mid = (F.col("price_min_eur") + F.col("price_max_eur")) / F.lit(2)
    return t.select(
        "product_id",
        sha256_hex(F.col("product_id")).alias("product_sk"),
        "product_name", "category", "subcategory", "default_brand", "is_private_label_eligible",
        "price_min_eur", "price_max_eur",
        F.round(mid, 2).cast("decimal(10,2)").alias("mid_price_eur"),
        F.when(mid < 5, "Budget").when(mid < 20, "Standard").otherwise("Premium").alias("price_band"),
        "unit", "seasonal_months", "vat_rate", "source_rows",
    )


def product_review(conformed: DataFrame) -> DataFrame:
    return _review(conformed, "product_id", "CONFLICTING_PRODUCT_PROFILE")


# Effective-dated prices -----------------------------------------------------------------

def price_versions_deduplicated(bronze_prices: DataFrame) -> DataFrame:
    """Accepted versions with identical rows collapsed; duplicate_count counts the copies."""
    return (
        accepted(bronze_prices)
        .groupBy(*PRICE_ATTRS)
        .agg(F.count(F.lit(1)).alias("duplicate_count"),
             F.max("_source_file_modified_at").alias("latest_source_file_modified_at"))
        .withColumn("price_version_sk", sha256_of(*[F.col(a) for a in PRICE_ATTRS]))
    )


#: Catalogue attributes that a price version repeats, and the code of a version that disagrees.
CATALOGUE_COPIES = {
    "product_name": "PRODUCT_NAME_MISMATCH", "category": "CATEGORY_MISMATCH", "subcategory": "SUBCATEGORY_MISMATCH",
    "default_brand": "BRAND_MISMATCH", "unit": "UNIT_MISMATCH", "vat_rate": "VAT_RATE_MISMATCH",
}


def price_versions_classified(dedup: DataFrame, products: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every version with its overlaps, the gap before it, and where it disagrees with the catalogue.

    A value that only one side has is a disagreement. Repeats and gaps are reported but trusted.
    """
    timeline = Window.partitionBy("product_id").orderBy("effective_from", "effective_to", "effective_price_eur",
                                                        "price_version_sk")
    days_uncovered = F.datediff("effective_from", F.lag("effective_to").over(timeline)) - 1
    versions = overlap_flags(dedup, "product_id", "effective_from", "effective_to",
                             tie=["effective_price_eur", "price_version_sk"], name="has_overlap"
                             ).withColumn("has_gap_before", F.coalesce(days_uncovered > 0, F.lit(False)))
    catalogue = products.select("product_id", "product_sk", F.struct(*CATALOGUE_COPIES).alias("listed"))
    compared = versions.join(catalogue, "product_id", "left")
    own = {a: brand_alias(F.col(a), cfg) if a == "default_brand" else F.col(a) for a in CATALOGUE_COPIES}
    barred = [("OVERLAPPING_SCD2_INTERVAL", F.col("has_overlap")),
              ("PRODUCT_NOT_IN_CURRENT_MASTER", F.col("listed").isNull())]
    barred += [(code, F.col("listed").isNotNull() & ~own[a].eqNullSafe(F.col(f"listed.{a}")))
               for a, code in CATALOGUE_COPIES.items()]
    repeated = ("EXACT_DUPLICATE_SCD2_ROW", F.col("duplicate_count") > 1)
    gap = ("SCD2_GAP_BEFORE_INTERVAL", F.col("has_gap_before"))
    reasons = codes([repeated, barred[0], gap, *barred[1:]])
    return compared.withColumns({"is_trusted": codes(barred) == "", "review_reasons": reasons}).drop("listed")


def price_history_trusted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("is_trusted")).select(
        "product_id", "effective_from", "effective_to", "effective_price_eur", "is_promo_price", "vat_rate",
        "duplicate_count", "has_gap_before", "price_version_sk", "product_name", "category", "subcategory",
        "default_brand", "unit",
    )


def price_history_review(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("review_reasons") != "").select(
        "product_id", "effective_from", "effective_to", "effective_price_eur", "is_promo_price", "vat_rate",
        "duplicate_count", "has_overlap", "has_gap_before", "is_trusted", "review_reasons", "price_version_sk",
    )


# Terminals ------------------------------------------------------------------------------

def terminal_profile(bronze_sales: DataFrame, stores: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Tills seen on accepted lines, per store and terminal, with trust and its reasons.

    Consistency is judged with min/max/count aggregates, so the grouping combines map-side and
    a flagship store's many lines never gather in one task.
    """
    acc = accepted(bronze_sales)
    latest = F.struct(F.col("order_timestamp"), F.col("ingestion_date"))
    g = acc.groupBy("store_id", "pos_terminal_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("terminal_type").alias("_n_type"),
        F.min("terminal_type").alias("_min_type"),
        F.max("terminal_type").alias("_max_type"),
        F.count("is_self_checkout").alias("_n_flag"),
        F.min(F.col("is_self_checkout").cast("int")).alias("_min_flag"),
        F.max(F.col("is_self_checkout").cast("int")).alias("_max_flag"),
        F.max_by(F.struct("terminal_type", "is_self_checkout"), latest).alias("_newest"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    known_store = stores.select("store_id", F.lit(True).alias("_store_known"))
    g = g.join(known_store, on="store_id", how="left")
    c = F.col
    type_conflict = c("_min_type") != c("_max_type")
    flag_conflict = c("_min_flag") != c("_max_flag")
    missing_type = c("_n_type") < c("lines")
    missing_flag = c("_n_flag") < c("lines")
    store_known = F.coalesce(c("_store_known"), F.lit(False))
    reasons = F.concat_ws(
        "|",
        F.when(type_conflict, F.lit("TERMINAL_TYPE_CONFLICT")),
        F.when(flag_conflict, F.lit("SELF_CHECKOUT_FLAG_CONFLICT")),
        F.when(missing_type, F.lit("MISSING_TERMINAL_TYPE")),
        F.when(missing_flag, F.lit("MISSING_SELF_CHECKOUT_FLAG")),
        F.when(~store_known, F.lit("STORE_NOT_IN_TRUSTED_DIMENSION")),
    )
    return g.select(
        "store_id", "pos_terminal_id",
        F.sha2(F.concat_ws("||", c("store_id"), c("pos_terminal_id")), 256).alias("terminal_sk"),
        c("_newest.terminal_type").alias("terminal_type"),
        c("_newest.is_self_checkout").alias("is_self_checkout"),
        "first_order_date", "last_order_date", "lines",
        reasons.alias("review_reasons"),
    ).withColumn("is_trusted", F.col("review_reasons") == "")


def terminal_dimension(profile: DataFrame) -> DataFrame:
    return profile.filter(F.col("is_trusted")).drop("review_reasons", "is_trusted")


def terminal_review(profile: DataFrame) -> DataFrame:
    return profile.filter(~F.col("is_trusted"))


def dimension_quality_summary(counts: list[tuple[str, DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """One row per dimension from (name, bronze rows, silver rows, review rows) frames."""
    parts = []
    for name, bronze, silver, review in counts:
        for column, frame in (("bronze_rows", bronze), ("silver_rows", silver), ("review_rows", review)):
            parts.append(frame.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("dimension"), column))
    return stack_counts(parts, "dimension", ["bronze_rows", "silver_rows", "review_rows"])
