"""Landing batches: immutable per-day files committed by a manifest written last.

`publish_batch` writes a batch's sales and return rows as header CSV files, one folder per
ingestion day, into a folder of this attempt; reads them back and checks them; and commits by
writing the manifest. Readers take only files that a manifest lists, so an attempt that ended early
leaves nothing visible and the batch can be published again. A batch that already has a manifest
is left as it is. One whose ingestion period overlaps another batch's is refused, and so is one with
sales on days for which no price is known.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.parsing import parse_date
from tillflow.sources.schemas import RETURN_COLUMNS, SALES_COLUMNS
from tillflow.sources.tables import read_if_there

#: Keeps files small enough to be hashed as one value.
ROWS_PER_FILE = 1_000_000


class BatchRefused(RuntimeError):
    """The batch can't be committed as it is."""


def make_batch_id(settings: dict) -> str:
    """16 hex digits of the SHA-256 of the batch settings."""
    text = json.dumps(settings, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def _write_days(df: DataFrame, columns: tuple[str, ...], path: str) -> None:
    """Few files a day; a large day is spread over several tasks."""
    day = F.coalesce(parse_date("ingestion_date").cast("string"), F.lit("unknown"))
    (df.select(*columns).withColumn("landing_day", day)
     .repartitionByRange("landing_day", F.xxhash64(*columns))
     .write.mode("errorifexists").partitionBy("landing_day").option("maxRecordsPerFile", ROWS_PER_FILE)
     .option("header", True).option("escape", '"').csv(path))


def _hashed_files(spark: SparkSession, path: str) -> DataFrame:
    """Size and SHA-256 of every file, read as binary by the executors."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(path)
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("file_bytes"),
                        F.sha2(F.col("content"), 256).alias("file_sha256"))


def _counted_files(spark: SparkSession, path: str, columns: tuple[str, ...], kind: str, event: str, basket: str) -> DataFrame:
    """Rows, late rows, baskets and ingestion days of every file, as it reads back."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    back = spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    back = back.select(F.col("_metadata.file_path").alias("file_path"), parse_date("ingestion_date").alias("ing"),
                       parse_date(event).alias("ev"), F.col(basket).alias("basket"))
    return back.groupBy("file_path").agg(
        F.lit(kind).alias("kind"), F.count("*").alias("rows"), F.count_if(F.col("ing") > F.col("ev")).alias("late_rows"),
        F.count_distinct("basket").alias("baskets"), F.min("ing").alias("first_day"), F.max("ing").alias("last_day"))


def _check(staged: DataFrame, expected_rows: int, published: DataFrame | None) -> None:
    """Refuses files that lost rows or have no digest, and a period that another batch covers already."""
    found = staged.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count_if(F.col("file_sha256").isNull()).alias("unread"),
                       F.min("first_day").alias("first"), F.max("last_day").alias("last")).first()
    if found["rows"] != expected_rows or found["unread"]:
        raise BatchRefused(f"{found['rows']} of {expected_rows} rows read back, {found['unread']} files without digest")
    if published is not None and found["first"]:
        periods = published.groupBy("batch_id").agg(F.min("first_day").alias("first"), F.max("last_day").alias("last"))
        other = periods.filter((F.col("first") <= F.lit(found["last"])) & (F.col("last") >= F.lit(found["first"]))).first()
        if other:
            raise BatchRefused(f"batch {other['batch_id']} covers {other['first']} to {other['last']} already")


def days_without_prices(sales: DataFrame, price_versions: DataFrame) -> DataFrame:
    """order_date and lines of every day with sales on which no price version is in force."""
    start, end = parse_date("effective_from"), parse_date("effective_to")
    covered = price_versions.select(start.alias("start"), end.alias("end")).distinct().filter("start <= end").select(
        F.explode(F.sequence("start", "end")).alias("order_date")).distinct()
    sold = sales.groupBy(parse_date("order_date").alias("order_date")).agg(F.count("*").alias("lines"))
    return sold.filter("order_date is not null").join(covered, "order_date", "left_anti")


def publish_batch(spark: SparkSession, sales: DataFrame, returns: DataFrame, landing_root: str,
                  batch_id: str, price_versions: DataFrame | None = None) -> DataFrame:
    """Lands one batch and returns its manifest rows (one per landed file).

    With price_versions every day with sales must have prices.
    """
    manifest_path = os.path.join(landing_root, "_manifests", f"batch={batch_id}")
    known = read_if_there(spark, manifest_path)
    if known is not None:
        return known
    if price_versions is not None:
        bare = days_without_prices(sales, price_versions).agg(F.count("*").alias("days"), F.min("order_date").alias("first")).first()
        if bare["days"]:
            raise BatchRefused(f"no prices on {bare['days']} days with sales, the first is {bare['first']}")
    attempt = os.path.join(landing_root, f"batch={batch_id}", f"attempt={uuid.uuid4().hex[:12]}")
    files = os.path.join(attempt, "files")
    _write_days(sales, SALES_COLUMNS, os.path.join(files, "transactions"))
    _write_days(returns, RETURN_COLUMNS, os.path.join(files, "returns"))
    counts = _counted_files(spark, os.path.join(files, "transactions"), SALES_COLUMNS, "transactions", "order_date", "basket_id")
    counts = counts.unionByName(_counted_files(
        spark, os.path.join(files, "returns"), RETURN_COLUMNS, "returns", "return_date", "original_basket_id"))
    draft = os.path.join(attempt, "manifest")
    (counts.join(_hashed_files(spark, files), "file_path", "left").withColumn("batch_id", F.lit(batch_id))
     .withColumn("published_at", F.current_timestamp()).write.parquet(draft))
    staged = spark.read.parquet(draft)
    _check(staged, sales.count() + returns.count(), published_batches(spark, landing_root))
    staged.coalesce(1).write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def published_batches(spark: SparkSession, landing_root: str) -> DataFrame | None:
    """The manifests of all batches published so far; None before the first."""
    return read_if_there(spark, os.path.join(landing_root, "_manifests"))
