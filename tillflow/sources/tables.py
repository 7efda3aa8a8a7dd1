"""Reading the landed tables, and a store for materialized intermediate tables.

`RawTables` reads the six landed inputs (Parquet, one table per name) from a folder given by
the caller. `TableStore` writes intermediate results as Parquet under the shared checkpoint
folder the cluster names in `spark.checkpoint.dir`, which both cuts lineage and lets later
jobs reuse a layer instead of recomputing it. Executors lost after a write cost nothing:
the files live on shared storage, not on the executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.master_files import SNAPSHOTS, read_snapshot

RAW_TABLES = ("pos_lines", "pos_returns", "store_master", "customer_master", "product_master", "price_versions")


@dataclass
class RawTables:
    """Landed tables: Parquet, but for master snapshots that come as CSV files in a folder of their own."""
    spark: SparkSession
    folder: str
    csv_masters: str | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        snapshots = {table: snapshot for snapshot, (table, *_) in SNAPSHOTS.items()}
        if self.csv_masters and name in snapshots:
            return read_snapshot(self.spark, self.csv_masters, snapshots[name])
        return self.spark.read.parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        return spread(self.read(name))

    @property
    def pos_lines(self) -> DataFrame:
        return self.read("pos_lines")

    @property
    def pos_returns(self) -> DataFrame:
        return self.read("pos_returns")

    @property
    def store_master(self) -> DataFrame:
        return self.read("store_master")

    @property
    def customer_master(self) -> DataFrame:
        return self.read("customer_master")

    @property
    def product_master(self) -> DataFrame:
        return self.read("product_master")

    @property
    def price_versions(self) -> DataFrame:
        return self.read("price_versions")


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path; None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def spread(df: DataFrame) -> DataFrame:
    """Spreads rows over the cluster when a landing arrives as fewer splits than cores.

    A landing of one unsplittable file would otherwise be typed and classified by a single task. Landed rows
    take several times their file's size in a shuffle, though, so a landing that keeps half of the cores busy
    is left alone, as all large ones are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster the setting must be present. Only a local session without it gets a fresh
    folder of its own (and the setting is then recorded on the session), which is what tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tillflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


class TableStore:
    """Parquet tables written under one run folder of the checkpoint root."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or checkpoint_root(spark)
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.folder = os.path.join(base, f"tillflow-{self.run_id}")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def put(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
            cluster_by: list[str] | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Writes df once and returns a DataFrame reading the written files.

        With cluster_by each file holds a range of these columns, so that a filter on them reads few files.
        finish adds columns that follow from a row's others; they are left out when rows are moved for clustering.
        """
        writer_df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by) if cluster_by else df
        if finish:
            df, writer_df = finish(df), finish(writer_df)
        writer = writer_df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        # A partitioned table without rows has no file that tells its columns.
        reader = self.spark.read.schema(df.schema) if partition_by else self.spark.read
        return reader.parquet(self.path(name))
