"""Audits of landed feeds and of trusted results, each a Spark job over whole tables.

They re-check what the landing process promises (keys resolve, trading days and hours,
quality-flag mix, walk-in rate, unique cards, retry partners, stable product attributes,
refund ceilings, batch periods, price coverage) and what the Silver and Gold layers promise
(routing, money identities, lateness, mart totals). Each returns findings as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.config import DEFAULT, Config
from tillflow.functions.parsing import blank_to_null, flag, parse_date, parse_decimal, parse_int, parse_timestamp
from tillflow.functions.rules import has_token
from tillflow.functions.values import brand_alias
from tillflow.operators.intervals import overlap_pairs
from tillflow.operators.scalars import one_row, union_all, unpivot_rows
from tillflow.plans import bronze as B
from tillflow.plans.marts import with_totals

M20 = "decimal(20,2)"


def foreign_key_audit(pos_lines: DataFrame, pos_returns: DataFrame, store_master: DataFrame,
                      product_master: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    known_stores = store_master.select(F.trim("store_id").alias("id")).distinct()
    known_products = product_master.select(F.trim("product_id").alias("id")).distinct()
    parts = []
    for fact, df in (("sales", pos_lines), ("returns", pos_returns)):
        for key_type, col, known in (("store", "store_id", known_stores), ("product", "product_id", known_products)):
            ids = (df.select(blank_to_null(col).alias("id")).filter(F.col("id").isNotNull())
                   .groupBy("id").agg(F.count(F.lit(1)).alias("rows")))
            missing = ids.join(known, on="id", how="left_anti")
            parts.append(missing.select(F.lit(fact).alias("fact"), F.lit(key_type).alias("key_type"), "id", "rows"))
    return union_all(parts)


def opening_hours_audit(pos_lines: DataFrame, stores: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per trusted store: lines, Sunday lines and lines outside that weekday's opening hours."""
    lines = pos_lines.select(
        F.trim("store_id").alias("store_id"), parse_date("order_date").alias("d"),
        parse_timestamp("order_date", "order_time").alias("ts"),
    ).filter(F.col("d").isNotNull() & F.col("ts").isNotNull())
    hours = stores.select(
        "store_id", F.from_json("opening_hours", "map<string,string>").alias("hours"))
    j = lines.join(hours, on="store_id", how="inner")
    day = F.lower(F.date_format("d", "EEEE"))
    spec = F.try_element_at(F.col("hours"), day)
    parts = F.split(spec, "-")
    minute = F.hour("ts") * 60 + F.minute("ts") + F.second("ts") / 60.0

    def hhmm(x: Column) -> Column:
        p = F.split(x, ":")
        return F.get(p, F.lit(0)).try_cast("int") * 60 + F.get(p, F.lit(1)).try_cast("int")

    # get() is null where a part is missing, as with "closed"; getItem() would end the job.
    open_m, close_m = hhmm(F.get(parts, F.lit(0))), hhmm(F.get(parts, F.lit(1)))
    closed = spec.isNull() | (F.lower(F.trim(spec)) == "closed") | open_m.isNull() | close_m.isNull()
    outside = closed | (minute < open_m) | (minute >= close_m)
    return j.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.dayofweek("d") == 1).alias("sunday_lines"),
        F.count_if(outside).alias("outside_hours_lines"),
    )


def _flag_class(flag_col: Column) -> Column:
    f = F.coalesce(flag_col, F.lit(""))
    return (F.when(f.contains("ERR:"), "ERR").when(f.contains("WARN:"), "WARN")
            .when(f.contains("INFO:"), "INFO").otherwise("OK"))


def quality_flag_mix_audit(pos_lines: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    spark = pos_lines.sparkSession
    targets = spark.createDataFrame([(k, v) for k, v in cfg.flag_class_targets], "flag_class string, target string")
    counts = pos_lines.groupBy(_flag_class(F.col("data_quality_flag")).alias("flag_class")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = pos_lines.agg(F.count(F.lit(1)).alias("_all"))
    j = with_totals(F.broadcast(targets).join(counts, on="flag_class", how="left"), total)
    share = F.round(F.try_divide(F.coalesce(F.col("rows"), F.lit(0)).cast("decimal(20,4)") * 100,
                                 F.nullif(F.col("_all"), F.lit(0)).cast("decimal(20,4)")), 2).cast("decimal(10,2)")
    target = F.col("target").cast("decimal(10,2)")
    return j.select(
        "flag_class", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), share.alias("share_pct"),
        target.alias("target_pct"),
        F.coalesce(F.abs(share - target) <= F.lit(cfg.flag_class_tolerance_pct), F.lit(False)).alias("within_target"),
    )


def walk_in_rate_audit(pos_lines: DataFrame, target_pct=None, cfg: Config = DEFAULT) -> DataFrame:
    target = F.lit(cfg.walk_in_target_pct if target_pct is None else target_pct).cast("decimal(10,2)")
    per_basket = (
        pos_lines.select(blank_to_null("basket_id").alias("basket_id"), blank_to_null("customer_id").alias("cid"))
        .filter(F.col("basket_id").isNotNull())
        .groupBy("basket_id").agg(F.bool_or(F.col("cid").isNull()).alias("walk_in"))
    )
    g = per_basket.agg(F.count(F.lit(1)).alias("baskets"), F.count_if("walk_in").alias("walk_in_baskets"))
    pct = F.round(F.try_divide(F.col("walk_in_baskets").cast("decimal(20,4)") * 100,
                               F.nullif(F.col("baskets"), F.lit(0)).cast("decimal(20,4)")), 2).cast("decimal(10,2)")
    return g.select("baskets", "walk_in_baskets", pct.alias("walk_in_pct"),
                    F.coalesce(F.abs(pct - target) <= F.lit(cfg.walk_in_tolerance_pct), F.lit(False))
                    .alias("within_target"))


def loyalty_card_audit(customer_master: DataFrame) -> DataFrame:
    rows = customer_master.select(blank_to_null("loyalty_card_id").alias("loyalty_card_id"),
                                  blank_to_null("customer_id").alias("customer_id")).filter(
        F.col("loyalty_card_id").isNotNull() & F.col("customer_id").isNotNull()).distinct()
    return (rows.groupBy("loyalty_card_id")
            .agg(F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .filter(F.col("customers") > 1))


def retry_partner_audit(pos_lines: DataFrame) -> DataFrame:
    """Flagged till retries whose record hash appears on no other row."""
    rows = pos_lines.select(
        "transaction_id", "basket_id", F.lower(F.trim("record_hash")).alias("record_hash"),
        parse_date("ingestion_date").alias("ingestion_date"),
        F.coalesce(F.col("data_quality_flag"), F.lit("")).contains("INFO:DUPLICATE_TXN").alias("_retry"),
    )
    per_hash = rows.filter(F.col("record_hash").isNotNull()).groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("_n"))
    flagged = rows.filter("_retry")
    j = flagged.join(per_hash, on="record_hash", how="left")
    return j.filter(F.coalesce(F.col("_n"), F.lit(0)) <= 1).select(
        "transaction_id", "basket_id", "record_hash", "ingestion_date")


def product_attribute_audit(pos_lines: DataFrame, stores: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    lines = pos_lines.select(
        blank_to_null("product_id").alias("product_id"),
        brand_alias(F.trim("brand"), cfg).alias("brand"),
        flag("is_private_label").alias("pl"),
        F.trim("store_id").alias("store_id"), F.trim("source_system").alias("source_system"),
    )
    prods = lines.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.array_sort(F.collect_set("brand")).alias("brands"),
        (F.count_distinct("brand") + F.max(F.col("brand").isNull().cast("int"))).alias("brand_count"),
        (F.count_distinct("pl") + F.max(F.col("pl").isNull().cast("int"))).alias("flag_count"),
    ).filter((F.col("brand_count") > 1) | (F.col("flag_count") > 1))
    src = stores.select("store_id", F.col("source_system").alias("_store_source"))
    mism = lines.filter(F.col("product_id").isNotNull()).join(src, on="store_id", how="inner").agg(
        F.count_if(~F.col("source_system").eqNullSafe(F.col("_store_source"))).alias("store_source_mismatch_lines"))
    return with_totals(prods, mism).select(
        "product_id", "brands", F.col("brand_count").cast("long"), F.col("flag_count").cast("long"),
        "store_source_mismatch_lines")


def refund_integrity_audit(pos_returns: DataFrame) -> DataFrame:
    rid = blank_to_null("return_id")
    refund = parse_decimal("refund_amount_eur", 14, 2)
    unit = parse_decimal("net_unit_price_eur", 14, 4)
    qty = parse_int("return_quantity")
    parsable = refund.isNotNull() & unit.isNotNull() & qty.isNotNull()
    g = pos_returns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(rid).alias("distinct_ids"),
        F.count(rid).alias("_with_id"),
        F.count_if(parsable & (refund > unit * qty + F.lit(0.011).cast("decimal(5,3)"))).alias("refund_violations"),
        F.count_if(~parsable).alias("unparsable_rows"),
    )
    return g.select("rows", "distinct_ids", (F.col("_with_id") - F.col("distinct_ids")).alias("duplicate_id_rows"),
                    "refund_violations", "unparsable_rows")


def landing_batch_audit(pos_lines: DataFrame, store_master: DataFrame, product_master: DataFrame,
                        cfg: Config = DEFAULT) -> DataFrame:
    stores = store_master.select(F.trim("store_id").alias("store_id"),
                                                 F.lit(True).alias("_s")).distinct()
    prods = product_master.select(F.trim("product_id").alias("product_id"),
                                                  F.lit(True).alias("_p")).distinct()
    rows = pos_lines.select(
        "_source_file_name",
        F.regexp_extract("_source_file_name", r"(\d{4}-\d{2}-\d{2})", 1).alias("_fd"),
        parse_date("ingestion_date").alias("ing"), parse_date("order_date").alias("od"),
        F.coalesce(F.col("data_quality_flag"), F.lit("")).contains("INFO:LATE_ARRIVAL").alias("_flag_late"),
        F.trim("store_id").alias("store_id"), F.trim("product_id").alias("product_id"),
    ).withColumn("file_date", F.nullif(F.col("_fd"), F.lit("")).try_cast("date"))
    j = rows.join(stores, on="store_id", how="left").join(prods, on="product_id", how="left")
    late = F.col("ing") > F.col("od")
    g = j.groupBy("_source_file_name").agg(
        F.first("file_date", ignorenulls=True).alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("ing") == F.col("file_date"), F.lit(False))).alias("date_mismatch_rows"),
        F.count_if(F.col("_flag_late") & ~F.coalesce(late, F.lit(False))).alias("falsely_late_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("_s").isNull() | F.col("_p").isNull()).alias("keys_missing"),
    )
    return g.select(F.col("_source_file_name").alias("source_file_name"), "file_date", "rows", "date_mismatch_rows",
                    F.coalesce(F.dayofweek("file_date") == 1, F.lit(False)).alias("is_sunday_file"),
                    "falsely_late_rows", "late_rows", "keys_missing")


def price_coverage_audit(products: DataFrame, price_versions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per catalogue product: versions, gaps, overlaps, horizon coverage and promotion lengths."""
    v = price_versions.select("product_id", "effective_from", "effective_to", "effective_price_eur", "is_promo_price")
    w = Window.partitionBy("product_id").orderBy("effective_from", "effective_to", "effective_price_eur")
    prev_end = F.lag("effective_to").over(w)
    v = v.withColumns({
        "_gap": F.coalesce(F.col("effective_from") > F.date_add(prev_end, 1), F.lit(False)),
        "_overlap": F.coalesce(F.col("effective_from") <= prev_end, F.lit(False)),
        "_promo_days": F.when(F.col("is_promo_price"),
                              F.datediff("effective_to", "effective_from") + 1),
    })
    g = v.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_gap").alias("gaps"),
        F.count_if("_overlap").alias("overlaps"),
        F.min("effective_from").alias("_first"),
        F.max("effective_to").alias("_last"),
        F.max("_promo_days").alias("longest_promo_days"),
    )
    j = products.select("product_id").join(g, on="product_id", how="left")
    covers = ((F.col("_first") <= F.lit(cfg.horizon_start).cast("date"))
              & (F.col("_last") >= F.lit(cfg.horizon_end).cast("date")) & (F.col("gaps") == 0))
    return j.select(
        "product_id", F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
        F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"),
        F.coalesce(covers, F.lit(False)).alias("covers_horizon"),
        F.col("longest_promo_days").cast("int").alias("longest_promo_days"),
        F.coalesce(F.col("longest_promo_days") > cfg.max_promo_days, F.lit(False)).alias("promo_too_long"),
    )


def price_interval_overlaps(price_versions: DataFrame) -> DataFrame:
    pairs = overlap_pairs(price_versions, "product_id", "effective_from", "effective_to",
                          order=["effective_from", "effective_to", "effective_price_eur", "price_version_sk"])
    return pairs.select(
        "product_id", F.col("effective_from_a").alias("from_a"), F.col("effective_to_a").alias("to_a"),
        F.col("effective_price_eur_a").alias("price_a"), F.col("effective_from_b").alias("from_b"),
        F.col("effective_to_b").alias("to_b"), F.col("effective_price_eur_b").alias("price_b"), "shared_days",
    )


def table_digests(df: DataFrame, key: str, ranges: int = 64) -> DataFrame:
    """Content digest per range of keys, whatever the order of rows: row count and sum of 64-bit row hashes.

    Hashing skips nulls, so each row's hash also covers which of its columns are null.
    """
    h = F.xxhash64(F.array(*[F.col(c).isNull() for c in df.columns]), *df.columns).cast("decimal(38,0)")
    return df.groupBy(key_range(key, ranges)).agg(F.count(F.lit(1)).alias("rows"), F.sum(h).cast("decimal(38,0)").alias("digest"))


def key_range(key: str, ranges: int = 64) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int").alias("key_range")


def table_digest_compare(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Whether two runs left the same multiset of rows, plus every differing row with its side.

    Digests per key range come first, so only rows of ranges that differ are compared with each other.
    side is left_only, right_only or summary; the summary row tells whether all digests are equal.
    """
    sides = [table_digests(t, key).select("key_range", F.struct("rows", "digest").alias(name))
             for t, name in ((left, "left"), (right, "right"))]
    both = sides[0].join(sides[1], "key_range", "full").filter("not (left <=> right)")
    differing = [r["key_range"] for r in both.select("key_range").collect()]  # at most as many as there are ranges
    mine, other = (t.filter(key_range(key).isin(differing)) for t in (left, right))
    rows = mine.exceptAll(other).withColumn("side", F.lit("left_only")).unionByName(
        other.exceptAll(mine).withColumn("side", F.lit("right_only")))
    summary = left.sparkSession.range(1).select(F.lit("summary").alias("side"))
    return rows.unionByName(summary, allowMissingColumns=True).withColumn("digests_equal", F.lit(not differing))


def store_source_consistency(pos_lines: DataFrame, stores: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    lines = pos_lines.select(F.trim("store_id").alias("store_id"), F.trim("source_system").alias("source_system"),
                             F.trim("pos_terminal_id").alias("terminal"))
    dim = stores.select("store_id", F.col("source_system").alias("_src"), "terminal_count")
    j = lines.join(dim, on="store_id", how="inner")
    term_stores = (lines.filter(F.col("terminal").isNotNull()).select("terminal", "store_id").distinct()
                   .groupBy("terminal").agg(F.count(F.lit(1)).alias("_stores")))
    j = j.join(term_stores, on="terminal", how="left")
    g = j.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("source_system").eqNullSafe(F.col("_src"))).alias("source_mismatch"),
        F.count_if(F.coalesce(F.col("_stores"), F.lit(0)) > 1).alias("terminal_shared"),
        F.count_distinct("terminal").alias("distinct_terminals"),
        F.max("terminal_count").alias("_tc"),
    )
    return g.select("store_id", "lines", "source_mismatch", "terminal_shared", "distinct_terminals",
                    F.coalesce(F.col("distinct_terminals") > F.col("_tc"), F.lit(False)).alias("terminal_count_exceeded"))


def batch_manifest(pos_lines: DataFrame) -> DataFrame:
    rows = pos_lines.select(
        F.trim("batch_id").alias("batch_id"), parse_date("ingestion_date").alias("ing"),
        parse_date("order_date").alias("od"), blank_to_null("basket_id").alias("basket_id"), "_source_file_name")
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ing") > F.col("od")).alias("late_rows"),
        F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("_source_file_name").alias("files"),
        F.min("ing").alias("first_ingestion_date"),
        F.max("ing").alias("last_ingestion_date"),
    )


def batch_period_overlap(pos_lines: DataFrame) -> DataFrame:
    periods = (
        pos_lines.select(blank_to_null("batch_id").alias("batch_id"), parse_date("ingestion_date").alias("ing"))
        .filter(F.col("batch_id").isNotNull() & F.col("ing").isNotNull())
        .groupBy("batch_id").agg(F.min("ing").alias("start"), F.max("ing").alias("end"))
        .withColumn("_all", F.lit(1))
    )
    pairs = overlap_pairs(periods, "_all", "start", "end", order=["batch_id"], bucket_days=7)
    return pairs.select(F.col("batch_id_a").alias("batch_a"), F.col("batch_id_b").alias("batch_b"),
                        F.col("shared_days").alias("overlap_days"))


def daily_arrival_counts(bronze_sales: DataFrame) -> DataFrame:
    """Per ingestion day and store: rows, quarantined, late, retried and the worst delay."""
    c = F.col
    return bronze_sales.groupBy("ingestion_date", "store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(c("status") == B.QUARANTINED).alias("quarantined"),
        F.count_if(c("ingestion_date") > c("order_date")).alias("late"),
        F.count_if(has_token(c("source_data_quality_flag"), "INFO:DUPLICATE_TXN")).alias("retries"),
        F.max(F.datediff("ingestion_date", "order_date")).alias("max_delay_days"),
    )


def late_arrival_restatement(fact_sales: DataFrame) -> DataFrame:
    c = F.col
    late = c("ingestion_date") > c("order_date")
    g = fact_sales.groupBy("order_date").agg(
        F.coalesce(F.sum(F.when(~late, c("net_sales_eur"))), F.lit(0)).cast(M20).alias("on_time_net_eur"),
        F.coalesce(F.sum(F.when(late, c("net_sales_eur"))), F.lit(0)).cast(M20).alias("late_net_eur"),
        F.count_if(late).alias("late_lines"),
        F.max(F.datediff("ingestion_date", "order_date")).cast("int").alias("max_delay_days"),
        F.max("ingestion_date").alias("last_ingestion_date"),
    )
    return g


def retry_trace(sales_routed: DataFrame, sales_classified: DataFrame, voids_classified: DataFrame) -> DataFrame:
    c = F.col
    removed = sales_routed.filter((c("hash_payloads") == 1) & (c("retry_rank") > 1)).groupBy("record_hash").agg(
        F.count(F.lit(1)).alias("removed_copies"), F.max("ingestion_date").alias("last_removed_ingestion_date"))
    surv = sales_routed.filter((c("hash_payloads") == 1) & (c("retry_rank") == 1)).select(
        "record_hash", "order_status", F.col("ingestion_date").alias("survivor_ingestion_date"))
    sale = sales_classified.select("record_hash", F.col("is_trusted").alias("_sale_ok"))
    void = voids_classified.select("record_hash", F.col("is_trusted").alias("_void_ok"))
    j = removed.join(surv, "record_hash", "left").join(sale, "record_hash", "left").join(void, "record_hash", "left")
    route = (F.when(c("_sale_ok"), "sale").when(~c("_sale_ok"), "sale_review").when(c("_void_ok"), "void")
             .when(~c("_void_ok"), "void_review").otherwise("unrouted"))
    return j.select("record_hash", "removed_copies", route.alias("survivor_route"), "survivor_ingestion_date",
                    "last_removed_ingestion_date")


def financial_audit(fact_sales: DataFrame, fact_returns: DataFrame, original_sales: DataFrame,
                    cfg: Config = DEFAULT) -> DataFrame:
    c = F.col
    zero = F.lit(0).cast(M20)
    vat = c("net_sales_eur") - c("net_sales_eur") / (F.lit(1) + c("effective_vat_rate"))
    sales = fact_sales.agg(
        F.coalesce(F.sum("gross_sales_eur"), zero).cast(M20).alias("gross_sales_eur"),
        F.coalesce(F.sum("discount_amount_eur"), zero).cast(M20).alias("discount_amount_eur"),
        F.coalesce(F.sum("net_sales_eur"), zero).cast(M20).alias("net_sales_eur"),
        F.coalesce(F.sum("net_ex_vat_eur"), zero).cast(M20).alias("net_ex_vat_eur"),
        F.count_if(F.abs(c("gross_sales_eur") - c("discount_amount_eur") - c("net_sales_eur")) > 0.03)
        .alias("gross_identity_breaks"),
        F.count_if(F.abs(c("net_ex_vat_eur") + vat - c("net_sales_eur")) > 0.03).alias("vat_identity_breaks"),
        F.count_if(c("customer_type") == "Walk-in").alias("walk_in_lines"),
        F.count_if(c("customer_type") == "Loyalty Member").alias("member_lines"),
        F.count_if(c("customer_type") == "Registered Non-member").alias("nonmember_lines"),
    )
    per_line = fact_returns.groupBy("original_basket_id", "product_id").agg(
        F.sum("return_quantity").alias("_rq"), F.sum("refund_amount_eur").alias("_rf"))
    ref = original_sales.select(F.col("basket_id").alias("original_basket_id"), "product_id", "sold_quantity",
                                "net_sales_eur")
    over = per_line.join(ref, on=["original_basket_id", "product_id"], how="left").agg(
        F.count_if((c("_rq") > c("sold_quantity"))
                   | (c("_rf") > c("net_sales_eur") + F.lit(cfg.revenue_tolerance_eur))).alias("over_returned"))
    return one_row([sales, over])


def lateness_profile(fact_sales: DataFrame, fact_returns: DataFrame) -> DataFrame:
    def prof(df: DataFrame, name: str, event: str) -> DataFrame:
        delay = F.datediff("ingestion_date", event)
        g = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > 0).alias("late_rows"),
                   F.max(delay).cast("int").alias("max_delay_days"))
        return g.select(F.lit(name).alias("fact"), "rows", "late_rows", "max_delay_days",
                        F.round(F.try_divide(F.col("late_rows").cast("decimal(20,4)") * 100,
                                             F.nullif(F.col("rows"), F.lit(0)).cast("decimal(20,4)")), 2)
                        .cast(M20).alias("late_pct"))
    return prof(fact_sales, "sales", "order_date").unionByName(prof(fact_returns, "returns", "return_date"))


def review_reason_histogram(reviews: dict[str, DataFrame]) -> DataFrame:
    """Rows per individual reason code in each review output."""
    parts = []
    for name, df in reviews.items():
        codes = df.select(F.explode(F.array_distinct(F.split("review_reasons", r"\|"))).alias("reason_code"))
        parts.append(codes.filter(F.col("reason_code") != "").groupBy("reason_code")
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("review_table", F.lit(name)))
    return union_all(parts).select("review_table", "reason_code", "rows")


def mart_audit(m) -> DataFrame:
    """Side-by-side mart figures as (audit, metric, value) rows."""
    c = F.col
    ltv = m.customer_ltv
    pp = m.product_performance()
    ra = m.return_analysis()
    metrics = one_row([
        m.daily_sales().agg(F.count(F.lit(1)).alias("daily_sales_rows"),
                            F.sum("net_sales_eur").alias("daily_sales_net")),
        m.baskets.agg(F.count(F.lit(1)).alias("basket_rows"), F.sum("net_sales_eur").alias("basket_net")),
        m.store_performance().agg(F.count(F.lit(1)).alias("store_rows"), F.sum("net_sales_eur").alias("store_net")),
        pp.agg(F.count(F.lit(1)).alias("product_rows"), F.sum("net_sales_eur").alias("product_net"),
               F.max(F.when(c("revenue_rank") == 25, c("cumulative_share_pct"))).alias("pareto_top25_share"),
               F.count_if(c("pareto_class").startswith("A")).alias("pareto_a_products")),
        ltv.agg(F.count(F.lit(1)).alias("customer_rows"), F.min("top_1000_rank").alias("top_rank_min"),
                F.max("top_1000_rank").alias("top_rank_max")),
        ra.agg(F.count(F.lit(1)).alias("return_analysis_rows"),
               F.sum("all_event_share_pct").alias("all_event_share_sum"),
               F.sum("all_refund_share_pct").alias("all_refund_share_sum")),
        m.hourly_traffic().agg(F.count(F.lit(1)).alias("hourly_rows"), F.sum("net_sales_eur").alias("hourly_net")),
    ])
    return unpivot_rows(metrics, [[F.lit(col).alias("metric"), F.col(col).cast("decimal(24,4)").alias("value")]
                                  for col in metrics.columns])
