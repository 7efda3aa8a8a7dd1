"""What a refresh leaves for those who correct the sources: source rows by status, reviews, logs and metrics.

The tables of one run become visible together. Each is written into a folder of the run, and a list of
them comes last; readers look only at runs that have a list. A refresh that fails on the way shows none of
its tables, and those of the run before stay in view.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import bronze as B
from tillflow.plans import dimensions as D
from tillflow.plans import returns as R
from tillflow.plans import sales as S
from tillflow.plans import set_aside as X
from tillflow.sources.tables import read_if_there


def run_tables(m) -> dict[str, DataFrame]:
    """Every such table of a refresh by its name."""
    tables = {}
    masters = {"stores": m.bronze_stores, "customers": m.bronze_customers, "products": m.bronze_products,
               "product_prices": m.bronze_prices}
    for name, rows in masters.items():
        tables[f"accepted_{name}"] = B.accepted(rows)
        tables[f"quarantined_{name}"] = rows.filter(F.col("status") == B.QUARANTINED)
    log = X.set_aside_log(m)
    for source in ("sales", "returns"):
        tables[f"{source}_set_aside"] = log.filter(F.col("source_name") == source).drop("source_name")
    return tables | {
        "store_review": D.store_review(m.store_conformance),
        "customer_review": D.customer_review(m.customer_conformance),
        "product_review": D.product_review(m.product_conformance),
        "price_review": D.price_history_review(m.price_classified),
        "terminal_review": D.terminal_review(m.terminal_profile),
        "sales_review": X.sales_review(m.sales_classified),
        "void_review": X.void_review(m.voids_classified),
        "return_review": X.return_review(m.returns_classified),
        "sales_quality_metrics": S.quality_metrics(m.sales_reconciliation()),
        "returns_quality_metrics": S.quality_metrics(m.returns_reconciliation()),
    }


def publish_run(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str) -> DataFrame:
    """Writes the tables of a run and then the list that makes them visible, which is returned."""
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(os.path.join(root, name, f"run={run_id}"))
    listed = spark.createDataFrame([(run_id, name) for name in tables], "run_id string, table_name string")
    listed = listed.withColumn("published_at", F.current_timestamp())
    listed.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "_runs", f"run={run_id}"))
    return listed


def published_table(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame | None:
    """The table as a run left it, the newest one if no run is named; None before the first."""
    runs = read_if_there(spark, os.path.join(root, "_runs"))
    if runs is None:
        return None
    found = runs.filter(F.col("table_name") == name)
    if run_id:
        found = found.filter(F.col("run_id") == run_id)
    newest = found.agg(F.max_by("run_id", "published_at")).first()[0]
    return spark.read.parquet(os.path.join(root, name, f"run={newest}")) if newest else None
