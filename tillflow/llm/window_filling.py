"""Packing documents into training windows by solving for how often to repeat combinations of lengths.

Lengths are rounded up to 64 steps of a window. All combinations of up to four rounded lengths that
fill a window exactly are enumerated, and non-negative least squares finds how often to use each so
that together they take the histogram of lengths. The counts are rounded to whole repeats; what they
leave over is packed greedily, longest first. The plan has the same small size for any corpus, and
documents find their place by their rank within their rounded length.

What rounding leaves free is filled to the last token with documents that are poured: every eighth
document that a task reads is laid end to end with the others and cut wherever a window ends. Only
these, and documents longer than a window, are cut. A window that stays partly empty shrinks to the
next power of two, at which sequences need no padding either. So there is no padding unless the poured
documents run out, as they can in a corpus where few lengths fit together.

Defined results: a null or empty text is one piece with only the end mark; rows with the same or no
doc_id are packed each on its own; an empty corpus gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.common import record_batches, rows, scratch, shuffle_width, texts_of
from tillflow.llm.word_tokens import word_encoder

STEPS, DEPTH = 64, 4
#: One document in so many is poured.
POURED = 8
SCHEMA = pa.schema([("task", pa.int64()), ("doc_id", pa.int64()), ("doc_tokens", pa.int64()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("poured", pa.bool_()), ("step", pa.int64()),
                    ("nth", pa.int64()), ("ids", pa.binary())])
DDL = ("task long, doc_id long, doc_tokens long, start long, length long, ids_crc32 long, poured boolean, step long,"
       " nth long, ids binary")


@dataclass
class Run:
    """Pieces of one rounded length, by rank, laid `each` to a window from first_window on."""
    step: int
    first_rank: int
    pieces: int
    first_window: int
    slot: int
    each: int


def combinations(steps: int, depth: int, least: int = 1) -> Iterator[tuple[int, ...]]:
    """Rising lists of up to `depth` lengths that add up to `steps`."""
    if steps >= least:
        yield (steps,)
    if depth > 1:
        for first in range(least, steps // 2 + 1):
            for rest in combinations(steps - first, depth - 1, first):
                yield first, *rest


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x closest to b, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        pull = np.where(used, -np.inf, a.T @ (b - a @ x))
        if not len(x) or pull.max() <= tolerance:
            break
        used[pull.argmax()] = True
        while True:
            wanted = np.zeros_like(x)
            wanted[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if wanted[used].min(initial=1) > 0:
                break
            below = used & (wanted <= 0)
            share = (x[below] / np.maximum(x[below] - wanted[below], 1e-300)).min()
            x += share * (wanted - x)
            used &= x > tolerance / max(1.0, len(x))
            x[~used] = 0
        x = wanted
    return x


def plan(counts: dict[int, int]) -> tuple[list[Run], int]:
    """Where the pieces of each rounded length go, and the number of windows."""
    left = dict(counts)
    taken = dict.fromkeys(counts, 0)
    runs, windows = [], 0

    def lay(lengths: tuple[int, ...], repeats: int) -> None:
        nonlocal windows
        slot = 0
        for n in sorted(set(lengths), reverse=True):
            each = lengths.count(n)
            runs.append(Run(n, taken[n], repeats * each, windows, slot, each))
            slot += each
            taken[n] += repeats * each
            left[n] -= repeats * each
        windows += repeats

    def possible(lengths: tuple[int, ...]) -> int:
        return min(left[n] // lengths.count(n) for n in set(lengths))

    fitting = [c for c in combinations(STEPS, DEPTH) if all(n in counts for n in c)]
    if fitting:
        lengths = sorted(counts)
        a = np.array([[c.count(n) for c in fitting] for n in lengths], float)
        repeats = non_negative_least_squares(a, np.array([counts[n] for n in lengths], float))
        for i in np.argsort(-repeats, kind="stable"):
            many = min(round(float(repeats[i])), possible(fitting[i]))
            if many > 0:
                lay(fitting[i], many)
    while any(left.values()):
        room, chosen = STEPS, ()
        for n in sorted((n for n in left if left[n]), reverse=True):
            fits = min(room // n, left[n])
            chosen += (n,) * fits
            room -= fits * n
        lay(chosen, possible(chosen))
    return runs, windows


def token_pieces(docs: DataFrame, vocabulary: str, window: int, end: int, keep_ids: bool) -> DataFrame:
    """Token ids of each document with its end mark, cut only where it is longer than a window.

    nth counts what the same task has before: pieces of the same rounded length or, for poured ones,
    tokens. ids stay with poured pieces, which may be cut later, and with all if keep_ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, before, poured_tokens = word_encoder(vocabulary), TaskContext.get().partitionId(), [0] * (STEPS + 1), 0

        def records() -> Iterator[tuple]:
            nonlocal poured_tokens
            for number, (doc_id, text) in enumerate(rows(batches, "doc_id", "text")):
                ids = np.append(encoder.encode(text), np.uint32(end)).astype("<u4")
                for start in range(0, len(ids), window):
                    data = ids[start:start + window].tobytes()
                    length, poured = len(data) // 4, number % POURED == 0 and len(data) < 4 * window
                    step = -(-length * STEPS // window)
                    yield (task, doc_id, len(ids), start, length, zlib.crc32(data), poured, step,
                           poured_tokens if poured else before[step], data if poured or keep_ids else None)
                    if poured:
                        poured_tokens += length
                    else:
                        before[step] += 1

        yield from record_batches(records(), SCHEMA, 100)

    return texts_of(docs).mapInArrow(cut, DDL)


def _with_earlier(pieces: DataFrame, amount: Column, *within: str) -> DataFrame:
    """Adds `earlier`: the amount in all tasks before, over the same values of `within`."""
    keys = ["task", *within]
    before = Window.partitionBy(*within).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sums = pieces.groupBy(*keys).agg(F.sum(amount).alias("amount"))
    return pieces.join(sums.select(*keys, F.coalesce(F.sum("amount").over(before), F.lit(0)).alias("earlier")), keys)


def laid_whole(pieces: DataFrame) -> tuple[DataFrame, int]:
    """The pieces that aren't poured with sequence_id and offset, and the number of windows."""
    spark: SparkSession = pieces.sparkSession
    histogram = {r["step"]: r["count"] for r in pieces.groupBy("step").count().collect()}  # at most STEPS rows
    runs, windows = plan(histogram)
    by_step = spark.createDataFrame([astuple(r) for r in runs], "step long, first_rank long, pieces long,"
                                    " first_window long, slot long, each long").groupBy("step").agg(
        F.collect_list(F.struct("first_rank", "pieces", "first_window", "slot", "each")).alias("runs"))
    ranked = _with_earlier(pieces, F.lit(1), "step").withColumn("rank", F.col("earlier") + F.col("nth"))
    placed = ranked.join(F.broadcast(by_step), "step").withColumn(  # at most STEPS rows
        "run", F.expr("filter(runs, r -> rank >= r.first_rank and rank < r.first_rank + r.pieces)[0]"))
    at = F.col("rank") - F.col("run.first_rank")
    placed = placed.withColumn("sequence_id", F.expr("run.first_window + (rank - run.first_rank) div run.each")).withColumn(
        "slot", F.col("run.slot") + at % F.col("run.each"))
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset"), windows


def free_places(placed: DataFrame, windows: int, window: int, poured_tokens: int) -> DataFrame:
    """sequence_id, used, free and the place of each free stretch in the stream of poured tokens.

    Windows of their own follow for tokens that the free stretches don't take: full ones, then one for
    each power of two in what is left.
    """
    spark: SparkSession = placed.sparkSession
    size = F.expr("if(used = 1, 1L, shiftleft(1L, length(bin(used - 1))))")  # the next power of two
    used = placed.groupBy("sequence_id").agg(F.sum("length").alias("used")).withColumn("free", size - F.col("used"))
    groups = max(1, windows // shuffle_width(spark))
    gaps = used.filter("free > 0").withColumn("task", F.expr(f"sequence_id div {groups}"))
    within = Window.partitionBy("task").orderBy("sequence_id").rowsBetween(Window.unboundedPreceding, -1)
    gaps = _with_earlier(gaps, F.col("free")).withColumn(
        "place", F.col("earlier") + F.coalesce(F.sum("free").over(within), F.lit(0))).select("sequence_id", "used", "free", "place")
    taken = gaps.agg(F.sum("free")).first()[0] or 0
    over = max(0, poured_tokens - taken)
    full, rest = divmod(over, window)
    own = spark.range(full).select((F.col("id") + windows).alias("sequence_id"), F.lit(0).alias("used"),
                                   F.lit(window).alias("free"), (F.col("id") * window + taken).alias("place"))
    small, place = [], taken + full * window
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            small.append((windows + full + len(small), 0, 1 << bit, place))
            place += 1 << bit
    return gaps.unionByName(own).unionByName(spark.createDataFrame(small, "sequence_id long, used long, free long, place long"))


def poured_into(pieces: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Poured pieces cut to the free places. Both lie on one line, and meet by the stretch of it that they touch."""
    stretches = "explode(sequence({0} div {1}, ({0} + {2} - 1) div {1}))"
    flow = _with_earlier(pieces, F.col("length")).withColumn("from", F.col("earlier") + F.col("nth"))
    flow = flow.withColumn("stretch", F.expr(stretches.format("from", window, "length")))
    gaps = places.withColumn("stretch", F.expr(stretches.format("place", window, "free")))
    first, last = F.greatest("from", "place"), F.least(F.expr("from + length"), F.expr("place + free"))
    met = flow.join(gaps, "stretch").withColumn("first", first).withColumn("many", last - first).filter(
        f"many > 0 and first div {window} = stretch")
    ids = F.expr("substring(ids, cast(4 * (first - from) + 1 as int), cast(4 * many as int))")
    return met.select("doc_id", (F.col("start") + F.col("first") - F.col("from")).alias("start"), F.col("many").alias("length"),
                      F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id",
                      (F.col("used") + F.col("first") - F.col("place")).alias("offset"), ids.alias("ids"))


def filled_windows(docs: DataFrame, vocabulary: str, window: int = 4096, end: int = 2, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence, and its token ids if asked for.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, with keep_ids, ids:
    little-endian unsigned 32-bit numbers. window must be a power of two.
    """
    store = scratch(docs.sparkSession)
    pieces = store.put("pieces", token_pieces(docs, vocabulary, window, end, keep_ids))
    whole, poured = pieces.filter("not poured"), pieces.filter("poured")
    placed, windows = laid_whole(whole if keep_ids else whole.drop("ids"))
    placed = store.put("placed", placed)
    poured_tokens = poured.agg(F.sum("length")).first()[0] or 0
    cut = poured_into(poured, free_places(placed, windows, window, poured_tokens), window)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * keep_ids
    return placed.select(*columns).unionByName(cut.select(*columns))
