"""Packing documents into training sequences of a fixed number of tokens.

Best-fit packing decides from the histogram of lengths alone: there are at most `capacity` lengths,
so the plan has the same small size for any corpus. Lengths are taken from long to short, and each
goes to the open sequences with the least room that still suffices. The plan is a list of runs: so
many documents of one length fill sequences from a certain number on. Documents then find their
slot by a join on their rank within their length.

Only documents longer than a sequence are cut. Their first piece takes what does not fill a whole
sequence. Defined results: a null or empty text is one piece that holds only the end mark; rows
with the same doc_id are packed each on its own; an empty corpus gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.common import encoded, forget_encoders, record_batches, rows, scratch, shuffle_width, texts_of

SCHEMA = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])


@dataclass
class Run:
    """Pieces of one length, ranks from first_rank on, laid `each` to a sequence from first_sequence on."""
    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int
    each: int


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over a histogram of lengths."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: sequences from a number on, and how many
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = min((r for r in room if r >= length), default=capacity)
            first, many = room[free].pop() if free in room else (opened, -(-left // (capacity // length)))
            if first == opened:
                opened += many
            if free in room and not room[free]:
                del room[free]
            each = free // length
            taken = min(left, many * each)
            full, rest = divmod(taken, each)
            runs.append(Run(length, rank, taken, first, capacity - free, each))
            for sequences, start, used in ((full, first, each), (min(rest, 1), first + full, rest),
                                           (many - full - min(rest, 1), first + full + min(rest, 1), 0)):
                if sequences and free > used * length:
                    room.setdefault(free - used * length, []).append((start, sequences))
            left, rank = left - taken, rank + taken
    return runs


def narrowed(ids: np.ndarray) -> bytes:
    return ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4").tobytes()


def widened(ids: Column, length: Column) -> Column:
    """Narrowed ids as 32-bit numbers again."""

    @F.pandas_udf("binary")
    def widen(held: pd.Series, many: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(d, "<u2" if len(d) == 2 * n else "<u4").astype("<u4").tobytes()
                          for d, n in zip(held, many)], dtype=object)

    return widen(ids, length)


def token_pieces(docs: DataFrame, ranks: str, capacity: int, keep_ids: bool = True) -> DataFrame:
    """Token ids of each document with an end mark (id 0), cut where it is longer than a sequence.

    ids_crc32 is the checksum of the ids as little-endian unsigned 32-bit numbers; without keep_ids only
    it stays. ids are held in 16 bits where all of a piece fit, which halves what is stored and moved.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple]:
            for row_id, doc_id, text in rows(batches, "row_id", "doc_id", "text"):
                ids = np.append(encoded(text, ranks), 0).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    yield (row_id, doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()),
                           narrowed(ids[start:end]) if keep_ids else None)

        yield from record_batches(records(), SCHEMA)
        forget_encoders()

    numbered = texts_of(docs).withColumn("row_id", F.monotonically_increasing_id())
    return numbered.mapInArrow(cut, "row_id long, doc_id long, piece int, start long, length long, ids_crc32 long,"
                                    " ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces, which need row_id, piece and length up to capacity.

    Ranks within a length are counted in groups of rows, so a frequent length is not one task's work.
    The pieces are read three times; write them to a table first.
    """
    spark: SparkSession = pieces.sparkSession
    groups = shuffle_width(spark)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("row_id", "piece"), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "part").agg(F.count("*").alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("earlier", F.coalesce(F.sum("many").over(before), F.lit(0))).drop("many")
    histogram = dict(tuple(r) for r in pieces.groupBy("length").count().collect())  # at most capacity rows
    runs = [astuple(r) for r in plan(histogram, capacity)]
    slots = spark.createDataFrame(runs, "length long, first_rank long, pieces long, first_sequence long,"
                                        " first_offset long, each long")
    within = Window.partitionBy("length", "part").orderBy("row_id", "piece")
    ranked = (grouped.withColumn("nth", F.row_number().over(within) - 1)
              .join(sizes, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("earlier")))
    # The runs of a length follow each other in rank: the last run that starts at or before a rank holds it.
    by_length = slots.groupBy("length").agg(F.sort_array(F.collect_list(F.struct(
        "first_rank", "pieces", "first_sequence", "first_offset", "each"))).alias("runs"))
    placed = ranked.join(F.broadcast(by_length), "length").withColumn(
        "run", F.expr("filter(runs, r -> rank >= r.first_rank and rank < r.first_rank + r.pieces)[0]"))
    at = F.col("rank") - F.col("run.first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("run.first_sequence") + F.floor(at / F.col("run.each"))).cast("long").alias("sequence_id"),
        (F.col("run.first_offset") + at % F.col("run.each") * F.col("length")).cast("long").alias("offset"))


def packed_documents(docs: DataFrame, ranks: str, capacity: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence, and its token ids if asked for."""
    store = scratch(docs.sparkSession)
    pieces = store.put("pieces", token_pieces(docs, ranks, capacity, keep_ids))
    placed = pack(pieces.drop("ids"), capacity)
    if keep_ids:
        placed = placed.join(pieces.select("row_id", "piece", "ids"), ["row_id", "piece"])
        placed = placed.withColumn("ids", widened(F.col("ids"), F.col("length")))
    return placed.drop("row_id")
