"""Spelling variants: words one edit apart, each with the frequent form that it is likely a slip of.

The vocabulary becomes a compressed trie, a distributed table of edges labelled with one or more
letters. A frontier of states (word, position, node, edits) walks it level by level, each level one
join with the edges: a state follows the edge that continues its word, or spends its only edit inside
an edge. States that end on another word after exactly one edit are neighbours.

Two words one edit apart share at least half of either their beginning or their end. So each word
starts at its own first half, once in the trie of words and once in the trie of reversed words, with no
edit spent before. That spares the top of the trie, where nearly every branch would be tried for every
word and all states would meet at one node.

Defined results: a null or empty text has no words; a missing document id counts as an empty one;
repeated rows count each; an empty vocabulary gives no rows. Words of any length are followed whole.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import record_batches, rows, scratch, texts_of
from tillflow.sources.tables import TableStore

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST, RAREST = 6, 5
#: A form occurs at least so many times as often as its variant.
DOMINANCE = 5
#: One in so many distinct words of a document loses a letter, which gives variants to measure against.
SLIPS = 199
#: Subtries under the first letters of half a word (at least three) never meet, so each is built by itself.
STEM = SHORTEST // 2
EDGE = pa.schema([("side", pa.bool_()), ("node", pa.string()), ("label", pa.string()), ("is_word", pa.bool_()), ("follows", pa.string())])


def lower_ascii(text: Column) -> Column:
    return F.when(text.rlike("[A-Z]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(text)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: words of at least six letters that occur at least five times, after the slips."""
    found = texts_of(docs).select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    found = found.filter(F.char_length("run") >= SHORTEST).select("doc_id", lower_ascii(F.col("run")).alias("run"))
    draw = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    slipped = F.expr("concat(left(run, cast(draw % char_length(run) as int)), substring(run, cast(draw % char_length(run) as int) + 2))")
    words = found.withColumn("draw", draw).select(F.when(F.col("draw") % SLIPS == 0, slipped).otherwise(F.col("run")).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter((F.char_length("word") >= SHORTEST) & (F.col("n") >= RAREST))


def _common(a: str, b: str) -> int:
    """Number of letters that two strings share at their start."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def trie_edges(nodes: DataFrame) -> DataFrame:
    """Edges of the compressed trie that has all `nodes` (side, text, is_word) as nodes of their own.

    follows holds the first letters of the edges that go on from the child. Each task reads its texts
    in order and holds only the path to the current one.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edges() -> Iterator[tuple]:
            path: list[list] = []  # side, text, is_word, follows

            def close(shared: int) -> Iterator[tuple]:
                while path and len(path[-1][1]) > shared:
                    side, text, is_word, follows = path.pop()
                    above = len(path[-1][1]) if path else 0
                    if above < shared:
                        path.append([side, text[:shared], False, ""])
                        above = shared
                    if above:
                        path[-1][3] += text[above]
                        yield side, text[:above], text[above:], is_word, follows

            for side, text, is_word in rows(batches, "side", "text", "is_word"):
                shared = _common(path[-1][1], text) if path and path[-1][0] == side else 0
                yield from close(shared if shared >= STEM else 0)
                path.append([side, text, is_word, ""])
            yield from close(0)

        yield from record_batches(edges(), EDGE, 5000)

    by_stem = nodes.repartition("side", F.substring("text", 1, STEM)).sortWithinPartitions("side", "text")
    return by_stem.mapInArrow(build, "side boolean, node string, label string, is_word boolean, follows string")


def neighbours(words: DataFrame, store: TableStore) -> DataFrame:
    """Pairs (word, near) exactly one inserted, deleted or replaced letter apart, in both directions."""
    sides = words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("side")).select(
        "side", F.when(F.col("side"), F.reverse("word")).otherwise(F.col("word")).alias("text"))
    half = F.expr("left(text, char_length(text) div 2)")
    nodes = sides.withColumn("is_word", F.lit(True)).unionByName(sides.select("side", half.alias("text"), F.lit(False).alias("is_word")))
    edges = store.put("edges", trie_edges(nodes.groupBy("side", "text").agg(F.max("is_word").alias("is_word"))))
    frontier = sides.select("side", "text", F.expr("char_length(text) div 2").alias("position"), half.alias("node"), F.lit(0).alias("edits"))
    # An edge that continues the word is followed. Otherwise its label and the letters it stands for differ
    # by the one edit, so the label covers as many letters of the word, one fewer or one more.
    step = F.expr("""
        if(startswith(rest, label), array(struct(char_length(label) as taken, edits as edits)),
           if(edits = 1, array(), transform(
               filter(array(0, -1, 1), d -> char_length(rest) >= char_length(label) + d
                      and levenshtein(left(rest, char_length(label) + d), label, 1) = 1),
               d -> struct(char_length(label) + d as taken, 1 as edits))))""")
    levels, level = [], 0
    while True:
        met = frontier.join(edges, ["side", "node"]).withColumn("rest", F.expr("substring(text, position + 1)"))
        moved = met.filter("edits = 0 or startswith(rest, label)").withColumn("step", F.explode(step)).select(
            "side", "text", F.expr("position + step.taken").alias("position"), F.expr("concat(node, label)").alias("node"),
            "step.edits", "is_word", "follows", F.expr("char_length(rest) - step.taken").alias("left"))
        moved = moved.withColumn("found", F.expr("is_word and left + edits = 1")).withColumn("open", F.expr(
            "if(edits = 0, follows <> '', left > 0 and contains(follows, substring(text, position + 1, 1)))"))
        levels.append(store.put(f"level-{level}", moved.filter("found or open").drop("is_word", "follows", "left")))
        frontier = levels[-1].filter("open").select("side", "text", "position", "node", "edits")
        level += 1
        if frontier.isEmpty():
            break
    found = levels[0]
    for more in levels[1:]:
        found = found.unionByName(more)
    forward = [F.when(F.col("side"), F.reverse(c)).otherwise(F.col(c)).alias(name) for c, name in (("text", "word"), ("node", "near"))]
    return found.filter("found").select(*forward).distinct()


def last_of_chains(links: DataFrame, store: TableStore) -> DataFrame:
    """For links (word, root) that never turn in a circle, the last word that each leads to.

    Every pass doubles the length of the jumps. Counts grow fivefold with each link, so chains are short.
    """
    for turn in range(64):
        links = store.put(f"links-{turn}", links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(onward, "root", "left")
        if joined.filter("further is not null").isEmpty():
            break
        links = joined.select("word", F.coalesce("further", "root").alias("root"))
    return links


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of the vocabulary.

    form is the most frequent near word (the first in code-point order among equals) if it occurs at
    least five times as often, else null. root follows forms to the last.
    """
    store = scratch(docs.sparkSession)
    counts = store.put("counts", word_counts(docs))
    pairs = neighbours(counts, store).join(counts.select(F.col("word").alias("near"), F.col("n").alias("form_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "near")).alias("best"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    judged = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(dominant, F.col("best.near")).alias("form"),
        F.when(dominant, -F.col("best.rank")).alias("form_n"))
    judged = store.put("judged", judged)
    roots = last_of_chains(judged.filter("form is not null").select("word", F.col("form").alias("root")), store)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
