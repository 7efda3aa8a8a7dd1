"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read
again as the next stage's docs. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import mixing, near_duplicates, packing, quality, secrets
from tillflow.llm.common import default_ranks, hand_over_in_small_batches, scratch
from tillflow.llm.jobs import documents


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail the rules on their text, or have weak signs and a bad source."""
    hand_over_in_small_batches(spark)
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    hand_over_in_small_batches(spark)
    return near_duplicates.one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in texts by marks; no document goes."""
    hand_over_in_small_batches(spark)
    return docs.withColumn("text", secrets.redacted(F.col("text"))).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes words of each source up to its target; texts may be taken in part, or twice."""
    hand_over_in_small_batches(spark)
    return mixing.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lays the documents' tokens into sequences of 2,048."""
    hand_over_in_small_batches(spark)
    return packing.packed_documents(docs, default_ranks(), 2048)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, store = documents(spark, folder), scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = store.put(f"stage-{number}", stage(spark, docs, folder))
    return docs
