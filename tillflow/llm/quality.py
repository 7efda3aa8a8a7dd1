"""Quality rules judged per document and per host.

Rules on the text alone find documents that are too short or repeat themselves; these are rejected.
Weaker signs (repeated lines, many symbols) are limits that depend on the host's record: the share of
failing documents per host is drawn towards the share of all hosts by a beta prior fitted to them, which
keeps a host with few documents from being judged by chance. A host that fails twice as often as hosts do
on average gets half the limits, one that fails half as often gets twice the limits. Documents without
weak signs stay, whatever their host.

Defined results: a null or empty text has no words and is rejected. Documents without a host form
one host. Repeated rows are judged and counted one by one. Texts are measured whole, at any length. An
empty corpus gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import WordHashes, scratch

SPACES, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Weak signs on an average host: share of lines that repeat an earlier one, and symbols per word.
MAX_REPEATED_LINES, MAX_SYMBOLS = 0.3, 0.1
RULES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(hashes) < 4:
        return 0
    windows = (hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(0x9E3779B97F4A7C15) + hashes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    hit = np.zeros(len(hashes), bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        hit[starts + k] = True
    return int(hit.sum())


def text_rules(text: str, hashes: WordHashes) -> tuple[int, ...]:
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes.of(words)), len(lines))


def rules_of(text: Column) -> Column:
    """What the rules look at, measured on each whole text."""

    @F.pandas_udf(RULES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        names = [x.split()[0] for x in RULES.split(", ")]
        for texts in batches:
            yield pd.DataFrame([text_rules(t or "", hashes) for t in texts], columns=names, dtype="int64")

    return measured(text)


def base_failed(rules: str = "rules") -> Column:
    words, repeated = F.col(f"{rules}.n_words"), F.col(f"{rules}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def weak_sign(rules: str = "rules", leniency: Column | None = None) -> Column:
    """Whether a text exceeds a limit, which leniency multiplies."""
    r = {n: F.col(f"{rules}.{n}") for n in ("n_dup_lines", "n_lines", "n_symbols", "n_words")}
    factor = F.lit(1.0) if leniency is None else leniency
    return ((r["n_dup_lines"] > MAX_REPEATED_LINES * factor * r["n_lines"])
            | (r["n_symbols"] > MAX_SYMBOLS * factor * r["n_words"]))


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """host, docs, failure_rate (drawn towards that of all hosts) and leniency, one row per host."""
    failed = (base_failed() | weak_sign()).cast("int")
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("docs"), F.sum(failed).alias("failures"))
    share = F.col("failures") / F.col("docs")
    # The fit takes one row: mean and variance of the shares, less the variance that chance alone gives.
    fit = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"), F.avg(1 / F.col("docs")).alias("chance"))
    mean, spread, chance = fit.first()
    mean = mean or 0.0
    own = max((spread or 0.0) - mean * (1 - mean) * (chance or 0.0), 1e-4)
    strength = max(mean * (1 - mean) / own - 1, 1.0)
    rate = (F.col("failures") + mean * strength) / (F.col("docs") + strength)
    return hosts.select("host", "docs", rate.alias("failure_rate"),
                        F.when(rate > 0, mean / rate).otherwise(1.0).alias("leniency"))


def judged(measured: DataFrame, verdicts: DataFrame, host: str) -> DataFrame:
    """measured with base_failed and kept."""
    hosts = verdicts.select(F.col("host").alias("_host"), F.col("leniency").alias("_leniency"))
    joined = measured.join(hosts, measured[host].eqNullSafe(hosts["_host"]), "left")
    kept = ~base_failed() & ~weak_sign(leniency=F.col("_leniency"))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", kept).drop("_host", "_leniency")


def good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """docs without those that the rules reject. Texts are measured twice rather than moved."""
    measured = docs.select(F.struct(*docs.columns).alias("doc"), F.col(host).alias("host"),
                           rules_of(F.col("text")).alias("rules"))
    rules = scratch(docs.sparkSession).put("rules", measured.select("host", "rules"))
    return judged(measured, host_verdicts(rules, "host"), "host").filter("kept").select("doc.*")
