"""What each of several filters removes from a corpus, alone, in every order and by fair share.

Filters overlap, so how much one removes depends on those that ran before it. The audit reduces each
part of the corpus to a histogram over the sets of filters that a document fails (32 sets for five
filters). Everything else follows from it: a coalition of filters removes the documents whose set
meets it. The differences between coalitions are the steps of every order. For the fair share, the
Hart-Mas-Colell potential of the removal game is computed from small coalitions to large ones; the
Shapley value of a filter is the potential of all filters less that of all others.

Defined results: a null or empty text has no words; parts that are null count as the empty string. A
text repeats an earlier one if a smaller document id has the same text; rows without an id neither
repeat nor are repeated, rows with one id don't repeat each other. A document is good or toxic if any
of its labels says so. An empty corpus gives no rows.
"""

from __future__ import annotations

import math
import string
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import texts_of
from tillflow.operators.joins import left_join_nullable_key

#: Filters in the order of their bits: too short, repetitive, shouting, symbols, an earlier text again.
FILTERS = "ABCDE"
COUNTS = ("docs", "good", "toxic")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters that look at nothing else (A to D)."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " "), "")
    many = F.size(words).cast("long")
    capitals = F.char_length(text) - F.char_length(F.translate(text, string.ascii_uppercase, ""))
    return [many < 100,
            100 * F.size(F.array_distinct(words)).cast("long") < 80 * many,
            100 * capitals.cast("long") > 10 * F.char_length(text),
            text.rlike("[#$%&*|]")]


def failure_histogram(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """part, failed (a bit for each filter), docs, good and toxic.

    Copies of a text fail the same filters, so they are counted together before anything is joined
    on the text: a text that fills a third of the corpus is a few rows by then.
    """
    failed = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(text_failures(F.col("text")))), F.lit(0))
    read = texts_of(docs, F.coalesce(F.col(part), F.lit("")).alias("part")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), failed.alias("failed"))
    rows = read.groupBy("doc_id", "part", "digest", "failed").agg(F.count("*").alias("docs"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = left_join_nullable_key(rows.withColumn("key", F.col("doc_id").cast("string")),
                                    marks.select(F.col("doc_id").cast("string").alias("key"), "good", "toxic"),
                                    "key", "digest").fillna(0, ["good", "toxic"])
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "docs")))
    copies = marked.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("docs").alias("docs"), first.alias("first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("docs")).otherwise(0)).alias("unnumbered"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == earliest, F.col("first.docs")).otherwise(0) + F.col("unnumbered")
    split = copies.withColumn("originals", originals).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("failed"), F.col("originals").alias("docs")),
            F.struct((F.col("failed") + 16).alias("failed"), (F.col("docs") - F.col("originals")).alias("docs")))))
    return split.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic")).alias("toxic"))


def coalitions(histogram: DataFrame) -> DataFrame:
    """One row per part: arrays over all coalitions of what each removes, and the potential.

    The potential of a coalition S is (removed(S) + the potentials of S less one filter) / |S|. It is
    held times |S|!, which keeps it a whole number.
    """
    sizes = range(1 << len(FILTERS))
    met = [F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(c)).otherwise(0)) for s in sizes)).alias(c)
           for c in COUNTS]
    weights = [math.factorial(max(s.bit_count() - 1, 0)) for s in sizes]
    removed = histogram.groupBy("part").agg(F.sum("docs").alias("total"), *met)
    return removed.withColumn("potential", F.expr(f"""
        aggregate(sequence(1, {len(sizes) - 1}), array(0L), (p, s) -> array_append(p,
            element_at(array({", ".join(map(str, weights))}), s + 1) * docs[s]
            + aggregate(sequence(0, {len(FILTERS) - 1}), 0L,
                        (t, i) -> t + if(getbit(s, i) = 1, p[s - shiftleft(1, i)], 0L))))"""))


def filter_audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step: documents kept, removed, and what they were.

    shapley is the sum over all orders of what the step's filter removes, at whatever step.
    """
    everything, many = (1 << len(FILTERS)) - 1, len(FILTERS)
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = coalitions(failure_histogram(docs, labels, part)).withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(many))))
    bit = f"shiftleft(1, instr('{FILTERS}', substr(filter_order, k, 1)) - 1)"
    steps = (steps.withColumn("own", F.expr(bit.replace("k", "step")))
             .withColumn("before", F.expr(f"aggregate(slice(sequence(1, {many}), 1, step - 1), 0, (m, k) -> m + {bit})"))
             .withColumn("after", F.col("before") + F.col("own")))

    def at(values: str, coalition: str | int | Column) -> Column:
        where = F.col(coalition) if isinstance(coalition, str) else F.lit(coalition) if isinstance(coalition, int) else coalition
        return F.get(values, where)

    others = everything - F.col("own")
    removed = at("docs", "after") - at("docs", "before")
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - at("docs", "after")).alias("kept"), removed.alias("removed"),
        (at("docs", "own") - removed).alias("redundant"), (at("docs", everything) - at("docs", others)).alias("unique_fails"),
        (at("good", "after") - at("good", "before")).alias("good_lost"),
        (at("toxic", "after") - at("toxic", "before")).alias("toxic_lost"),
        (at("potential", everything) - many * at("potential", others)).alias("shapley"))
