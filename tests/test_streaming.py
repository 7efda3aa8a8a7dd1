"""Ingest of landed tables that grow: several part files, a restart and a late file."""

from pyspark.sql import functions as F

from tillflow import jobs


def test_each_landed_row_is_ingested_once(spark, data_dir, tmp_path):
    source = spark.read.parquet(f"{data_dir}/sf0.001/pos_lines.parquet")
    table = str(tmp_path / "pos_lines.parquet")
    source.filter("ingestion_date < '2025-06-01'").repartition(3).write.parquet(table)
    early = spark.read.parquet(table).count()
    assert jobs.bronze_sales_ingest(spark, str(tmp_path)).count() == early
    assert jobs.bronze_sales_ingest(spark, str(tmp_path)).count() == early  # a restart finds nothing new
    source.filter("not coalesce(ingestion_date < '2025-06-01', false)").coalesce(1).write.mode("append").parquet(table)
    found = jobs.bronze_sales_ingest(spark, str(tmp_path))
    assert found.count() == source.count() > early
    assert jobs.daily_arrival_monitor(spark, str(tmp_path)).agg(F.sum("rows")).first()[0] == source.count()
