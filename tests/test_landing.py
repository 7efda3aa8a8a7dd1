"""Publishing batches: complete manifests, repeated and interrupted attempts, and refused overlaps."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tillflow.sources import landing as L
from tillflow.sources.tables import spread


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    sales, returns = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("pos_lines", "pos_returns"))
    return sales.filter("ingestion_date < '2025-02-01'"), returns.filter("ingestion_date < '2025-02-01'")


def test_batch_is_published_once_and_whole(spark, tables, tmp_path, monkeypatch):
    sales, returns = tables
    root = str(tmp_path)

    def lost(*_):
        raise ConnectionError("made up for the test: the attempt ends before its manifest")

    with monkeypatch.context() as broken:
        broken.setattr(L, "_check", lost)
        with pytest.raises(ConnectionError):
            L.publish_batch(spark, sales, returns, root, "b1")
    assert L.published_batches(spark, root) is None
    manifest = L.publish_batch(spark, sales, returns, root, "b1")
    assert manifest.filter("file_bytes is null or length(file_sha256) <> 64").count() == 0
    assert manifest.agg({"rows": "sum"}).first()[0] == sales.count() + returns.count()
    assert L.publish_batch(spark, sales, returns, root, "b1").count() == manifest.count()
    with pytest.raises(L.BatchRefused, match="b1"):
        L.publish_batch(spark, sales, returns, root, "b2")
    assert {r.batch_id for r in L.published_batches(spark, root).select("batch_id").collect()} == {"b1"}


def test_batch_with_sales_on_days_without_prices_is_refused(spark, tables, tmp_path):
    sales, returns = tables
    bare = sales.filter("order_date rlike '^2024-..-..$'").agg({"order_date": "min"}).first()[0]
    before, after = (str(date.fromisoformat(bare) + timedelta(n)) for n in (-1, 1))
    prices = spark.createDataFrame([("2023-12-01", before), (after, "2026-01-31"), (after, before), (None, "x")],
                                   "effective_from string, effective_to string")
    missing = L.days_without_prices(sales, prices).collect()
    assert [(str(r.order_date), r.lines) for r in missing] == [(bare, sales.filter(F.col("order_date") == bare).count())]
    with pytest.raises(L.BatchRefused, match=bare):
        L.publish_batch(spark, sales, returns, str(tmp_path), "b1", prices)
    assert L.published_batches(spark, str(tmp_path)) is None


def test_only_landings_of_very_few_splits_are_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    most, one = spark.range(0, 100, 1, cores - 1), spark.range(0, 100, 1, 1)
    assert spread(most).rdd.getNumPartitions() == cores - 1
    assert spread(one).rdd.getNumPartitions() == cores
