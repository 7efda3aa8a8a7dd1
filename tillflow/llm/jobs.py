"""The corpus operators applied to the documents table of a folder.

Each function takes (spark, folder), reads the whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (filter_audit, language_model, mixing, near_duplicates, packing, phrases, quality, secrets,
                          spellings, suffix_order, suffix_trees, token_counts, window_filling)
from tillflow.llm.common import default_ranks, hand_over_in_small_batches, scratch

#: Documents with more tokens than this don't fit a short training context.
TOKEN_LIMIT = 512


def documents(spark: SparkSession, folder: str) -> DataFrame:
    hand_over_in_small_batches(spark)
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike each is to an edited copy and to its neighbour."""
    return phrases.edited_pairs(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens, with checksums of their ids."""
    return packing.packed_documents(documents(spark, folder), default_ranks(), 2048, keep_ids=False)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the short context."""
    counts = token_counts.token_counts(documents(spark, folder), default_ranks())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with a digest of those that have a known form."""
    found = secrets.secret_report(documents(spark, folder))
    of_kind = {k: F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
               for k in secrets.KINDS}
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", of_kind["assign"], of_kind["access"], of_kind["hex"],
                        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
                        of_kind["entropy"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mixed, _ = mixing.mixed(documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep by their text and their source's record, and what was measured."""
    docs = documents(spark, folder).select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                           quality.rules_of(F.col("text")).alias("rules"))
    measured = scratch(spark).put("rules", docs)
    verdicts = quality.host_verdicts(measured, "source")
    return quality.judged(measured, verdicts, "source").select(
        "doc_id", *(f"rules.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, named by its smallest id."""
    return near_duplicates.duplicate_classes(documents(spark, folder)).select("doc_id", "class_id", "class_size")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = documents(spark, folder)
    model = language_model.train(docs.filter(~language_model.held_out(F.col("doc_id"))))
    scored = language_model.scores(docs, model)
    return scored.select("doc_id", language_model.held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def texts_without_earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes of an earlier one, and a digest of the rest."""
    kept = suffix_order.without_earlier_strings(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 35 words that stand elsewhere too, and a digest of the rest."""
    kept = suffix_trees.without_repeated_sequences(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training windows of 4,096 tokens without padding, with checksums of their ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return window_filling.filled_windows(documents(spark, folder), vocabulary, 4096, end=2, keep_ids=False)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary of all documents with neighbouring spellings and the form that each word follows."""
    return spellings.spelling_variants(documents(spark, folder)).select("word", "form", "root", "n", "n_near", "form_n")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each language in every order, and the fair share of each."""
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    return filter_audit.filter_audit(documents(spark, folder), labels, "lang")
