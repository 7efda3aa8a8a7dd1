"""Mixing the sources of a corpus to target weights.

The words of each source form one long stream, cut into blocks of fixed length. Every output shard
draws how many blocks it takes from each source (multinomial draws, from what a source still has to
give). A source's slots are mapped to its blocks by a pseudorandom permutation, one for each pass
over the source, and slots and blocks meet by a join on the block's number.

Weights are given to the sources in code-point order (null last) and repeat. Together the sources
give `volume` times the corpus, and no source more than `most` times its own size: what a source
cannot give is shared out again by weight.

The driver holds one number for each source and shard, whatever the corpus's size. Results depend
only on the rows and the seed, not on how they are partitioned. Defined results: a null or empty text
has size 0 and is never taken; rows that repeat an id count each on its own; an empty corpus gives none.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import mix, scratch, shuffle_width

WEIGHTS = (3, 1, 2)
#: Groups in which places in a source's stream are counted, so that no source is one task's work.
GROUPS = 4096
#: Slots made from one planned row at a time.
STEP = 8192
WORDS = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[int], volume: float, most: float) -> list[float]:
    """Words to take from each source."""
    out, left = [0.0] * len(sizes), volume * sum(sizes)
    open_ = {i for i, s in enumerate(sizes) if s}
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            out[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(out[i] for i in full) if full else left
        open_ = open_ - full if full else set()
    return out


def draw_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws that use up the quotas exactly."""
    rng = np.random.default_rng(seed)
    left, total = quotas.astype(np.int64).copy(), int(quotas.sum())
    drawn = np.zeros((shards, len(quotas)), np.int64)
    for k in range(shards):
        missing = total * (k + 1) // shards - total * k // shards
        while missing:
            got = np.minimum(rng.multinomial(missing, left / left.sum()), left)
            drawn[k] += got
            left -= got
            missing -= int(got.sum())
    return drawn


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 for each key: a Feistel network, walked until inside."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right, m = out[todo] >> half[todo], out[todo] & mask[todo], mask[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] * np.uint64(5) + np.uint64(turn)) & m)
        out[todo] = (left << half[todo]) | right
        todo &= out >= size.astype(np.uint64)
    return out.astype(np.int64)


def mixed(docs: DataFrame, volume: float = 1.5, most: float = 2.0, block: int = 128, shards: int = 64,
          seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: documents, and their pieces.

    Documents: row_id, doc_id, digest (of the text), source, size, source_size, target, taken. Pieces: row_id,
    pass (0 for the first time a source's words are used), first_word and words, with the shard and slot they go to.
    """
    spark = docs.sparkSession
    store = scratch(spark)
    sized = store.put("sizes", docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.xxhash64("text").alias("digest"), F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    found = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    goal = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(found))], volume, most)
    blocks = [-(-s // block) for s in sizes]
    quotas = np.array([round(g * b / s) if s else 0 for g, b, s in zip(goal, blocks, sizes)], np.int64)
    drawn = draw_counts(quotas, shards, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    sources = spark.createDataFrame([(r[0], i, r[1], g, b) for i, (r, g, b) in enumerate(zip(found, goal, blocks))],
                                    "name string, number int, source_size long, target double, blocks long")
    planned = spark.createDataFrame(
        [(k, i, int(first[k, i]), int(drawn[k, i]), blocks[i]) for k, i in zip(*map(np.ndarray.tolist, drawn.nonzero()))],
        "shard int, number int, first long, many long, blocks long")

    @F.pandas_udf("long")
    def block_of(index: pd.Series, size: pd.Series, number: pd.Series, turn: pd.Series) -> pd.Series:
        key = mix((number * 1_000_003 + turn * 101 + seed).to_numpy().astype(np.uint64))
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key))

    ranges = planned.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("many") - 1, F.lit(STEP)))).repartition(
        shuffle_width(spark), "number", "shard", "at")  # a number keeps Spark from merging the small parts before they grow
    slots = (ranges.withColumn("slot", F.explode(F.expr(f"sequence(at, least(at + {STEP}, many) - 1)")))
             .withColumn("nth", F.col("first") + F.col("slot"))
             .withColumn("pass", F.floor(F.col("nth") / F.col("blocks")).cast("int"))
             .select("shard", "slot", "number", "pass",
                     block_of(F.col("nth") % F.col("blocks"), "blocks", "number", "pass").alias("block")))

    named = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["name"]))
    named = named.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    sums = named.groupBy("number", "group").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("number", "group").orderBy("doc_id", "digest", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (named.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(sums, ["number", "group"])
              .withColumn("start", F.col("before") + F.col("within")))
    pieces = (placed.filter("size > 0")
              .withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
              .withColumn("first_word", F.greatest(F.col("block") * block - F.col("start"), F.lit(0)))
              .withColumn("words", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")) - F.col("first_word")))
    # Slots grow with the corpus, but Spark takes them to be as small as the plan they come from: no broadcast.
    taken = store.put("taken", pieces.select("row_id", "number", "block", "first_word", "words")
                      .join(slots.hint("merge"), ["number", "block"]).drop("number", "block"))
    totals = taken.groupBy("row_id").agg(F.sum("words").alias("taken"))
    documents = named.join(totals, "row_id", "left").select(
        "row_id", "doc_id", "digest", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return documents, taken


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix as documents: for each pass over a text one row, with the words that the mix takes in that pass.

    Words keep the white space between them; parts that don't meet are joined by a line break. Columns are those
    of docs, with n_chars (if there) set anew. The pieces of one text number as many as its blocks.
    """
    documents, pieces = mixed(docs)
    parts = pieces.groupBy("row_id", "pass").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("parts"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("_id"),
                        F.xxhash64("text").alias("_digest")).dropDuplicates(["_id", "_digest"])

    @F.pandas_udf("string")
    def cut(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([words_at(t, [(p["first_word"], p["words"]) for p in ps]) for t, ps in zip(texts, parts)])

    taken = parts.join(documents.select("row_id", "doc_id", "digest"), "row_id")
    found = taken.join(keyed, taken["doc_id"].eqNullSafe(keyed["_id"]) & (taken["digest"] == keyed["_digest"]))
    found = found.select("doc", cut("doc.text", "parts").alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return found.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def words_at(text: str, parts: list[tuple[int, int]]) -> str:
    """The words of text from first_word on, so many of them, for each part."""
    spans = [m.span() for m in re.finditer(WORDS, text)]
    runs: list[list[int]] = []
    for first, many in parts:
        if runs and runs[-1][1] == first:
            runs[-1][1] = first + many
        else:
            runs.append([first, first + many])
    return "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in runs)
