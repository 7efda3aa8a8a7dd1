"""Master snapshots as header CSV files, read as text without losing a character.

Tills trust what the store snapshot says about them, so a store file that doesn't fit its header fails
the load. In the other snapshots a record that doesn't fit is kept as it stands in `_rescued_data`, and
Bronze sets it aside with that reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.sources import schemas as S

#: Snapshot, the table it becomes, its header, and whether a malformed record fails the load.
SNAPSHOTS = {
    "stores": ("store_master", S.STORE_COLUMNS, True),
    "customers": ("customer_master", S.CUSTOMER_COLUMNS, False),
    "products": ("product_master", S.PRODUCT_COLUMNS, False),
    "product_prices": ("price_versions", S.PRICE_COLUMNS, False),
}
#: Quotes are doubled inside quoted fields, which may hold line breaks; nothing is trimmed on either side.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def snapshot_path(folder: str, snapshot: str) -> str:
    return os.path.join(folder, f"{snapshot}.csv")


def read_snapshot(spark: SparkSession, folder: str, snapshot: str) -> DataFrame:
    """The snapshot's fields as text (empty ones are null), `_rescued_data` and the file of each row."""
    _, columns, strict = SNAPSHOTS[snapshot]
    schema = S.text_schema(columns)
    if not strict:
        schema = T.StructType([*schema.fields, T.StructField("_rescued_data", T.StringType())])
    rows = spark.read.schema(schema).options(**CSV_FORMAT).options(
        multiLine=True, enforceSchema=False, columnPruning=False, mode="FAILFAST" if strict else "PERMISSIVE",
        columnNameOfCorruptRecord="_rescued_data").csv(snapshot_path(folder, snapshot))
    rescued = F.lit(None).cast("string") if strict else F.col("_rescued_data")
    return rows.select(
        *(F.nullif(F.col(c), F.lit("")).alias(c) for c in columns), rescued.alias("_rescued_data"),
        F.col("_metadata.file_path").alias("_source_file_path"), F.col("_metadata.file_name").alias("_source_file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_source_file_modified_at"))


def master_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all four snapshots: snapshot, record_id (its first field), fields, and where it came from."""
    parts = [read_snapshot(spark, folder, name).select(
        F.lit(name).alias("snapshot"), F.col(columns[0]).alias("record_id"), F.array(*columns).alias("fields"),
        "_rescued_data", "_source_file_path", "_source_file_name", "_source_file_modified_at")
        for name, (_, columns, _) in SNAPSHOTS.items()]
    records = parts[0]
    for more in parts[1:]:
        records = records.unionByName(more)
    return records
