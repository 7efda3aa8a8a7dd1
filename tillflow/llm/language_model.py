"""Scoring texts with a word-pair language model (interpolated modified Kneser-Ney).

Word pairs are counted in Spark. Counts travel as sorted blocks of keys, are merged for each key
range and written as sorted arrays to the shared checkpoint folder; scoring tasks map these files
into memory and search them, so no task or driver ever loads the model. The model's size follows the
corpus. Words are lower-cased (A-Z) and each text ends with an end token.

The folder in `spark.checkpoint.dir` must be a path that all executors mount, since files are mapped.

Defined results: a null or empty text is the end token alone; a null doc_id is trained on; without
any training text every token is unknown and gets the uniform probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import SortedArrays, part_of
from tillflow.llm.common import WordHashes, scratch, shuffle_width, texts_of

START, END = np.uint64(0x5354415254000001), np.uint64(0x454E440000000001)
#: Odd factor that spreads pairs over the key range; its inverse gives the pair back.
SPREAD = 0x9E3779B97F4A7C15
UNSPREAD = np.uint64(pow(SPREAD, -1, 2**64))
LOW = np.uint64(0xFFFFFFFF)
#: Tokens counted in a task before it sends on what it has.
FLUSH = 4_000_000
WORD_COLUMNS = ("pairs", "ones", "twos", "more", "before")


def held_out(doc_id: Column) -> Column:
    """One document in seven is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def tokens_of(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text starts."""
    words = [t.encode().lower().split() for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(counts) - counts
    tokens = np.full(int(counts.sum()), END)
    inner = np.ones(len(tokens), bool)
    inner[starts + counts - 1] = False
    tokens[inner] = hashes.of([w for ws in words for w in ws])
    return tokens, starts


def pairs_of(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Key of each token together with the one before it."""
    before = np.concatenate([[START], tokens[:-1]]) if len(tokens) else tokens
    before[starts] = START
    return ((before >> np.uint64(32) << np.uint64(32)) | (tokens >> np.uint64(32))) * np.uint64(SPREAD)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], *(np.add.reduceat(v[order].astype(np.int64), first) for v in values)


BLOCK = pa.schema([("part", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("counts", pa.binary())])
BLOCK_DDL = "part int, kind string, keys binary, counts binary"


def _blocks(kind: str, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """Sorted keys cut into one row for each range; counts may have several rows."""
    counts = np.atleast_2d(counts).astype(np.uint32)
    ends = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
    full = [p for p in range(parts) if ends[p] < ends[p + 1]]
    return pa.RecordBatch.from_arrays([
        pa.array(full, pa.int32()), pa.array([kind] * len(full), pa.string()),
        pa.array([keys[ends[p]:ends[p + 1]].tobytes() for p in full], pa.binary()),
        pa.array([counts[:, ends[p]:ends[p + 1]].tobytes() for p in full], pa.binary())], schema=BLOCK)


def _merged(batches: Iterator[pa.RecordBatch], rows_of: dict[str, int]) -> Iterator[tuple[int, str, tuple]]:
    """The blocks of each range and kind, added up; a task usually has one range."""
    held: dict[tuple[int, str], list] = {}
    for batch in batches:
        for part, kind, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            held.setdefault((part, kind), []).append(
                (np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).reshape(rows_of[kind], -1)))
    while held:
        (part, kind), blocks = held.popitem()
        yield part, kind, _summed(np.concatenate([b[0] for b in blocks]), *np.concatenate([b[1] for b in blocks], axis=1))


def discounts(counts: list[int]) -> list[float]:
    """What is taken from counts of 1, 2 and 3 or more, given how many there are of 1 to 4."""
    n = [float(x) for x in counts]
    if min(n) <= 0:
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3)]


def _discount(counts: np.ndarray, by: list[float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3)]


@dataclass
class Model:
    """Where the arrays lie, and the few numbers that hold for all of them."""
    arrays: SortedArrays
    tokens: int
    vocabulary: int
    pair_types: int
    pair_discounts: list[float]
    word_discounts: list[float]
    word_rest: float

    def _find(self, name: str, keys: np.ndarray, *values: str) -> tuple[np.ndarray, ...]:
        """For each key its values in the arrays of that name, 0 where there is none."""
        wanted, back = np.unique(keys, return_inverse=True)
        return tuple(v[back] for v in self.arrays.find(name, wanted, part_of(wanted, self.arrays.parts), *values)[1:])

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        return self._find("word", tokens, "count")[0]

    def log10(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log probability of each token after the one before it."""
        pairs = pairs_of(tokens, starts)
        count, = self._find("pair", pairs, "count")
        before = pairs * UNSPREAD >> np.uint64(32) << np.uint64(32)
        total, ones, twos, more = self._find("stat", before, *WORD_COLUMNS[:4])
        followed, = self._find("stat", tokens >> np.uint64(32) << np.uint64(32), "before")
        lower = ((followed - _discount(followed, self.word_discounts)) / max(self.pair_types, 1)
                 + self.word_rest / (self.vocabulary + 1))
        rest = ones * self.pair_discounts[0] + twos * self.pair_discounts[1] + more * self.pair_discounts[2]
        seen = np.maximum(total, 1)
        return np.log10(np.where(total > 0, (count - _discount(count, self.pair_discounts) + rest * lower) / seen, lower))


def train(docs: DataFrame) -> Model:
    """Counts words and word pairs of all documents and writes the model's arrays."""
    spark = docs.sparkSession
    parts, store = shuffle_width(spark), scratch(spark)
    arrays = SortedArrays.within(store, parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            for i, kind in enumerate(("word", "pair")):
                yield _blocks(kind, *np.unique(np.concatenate([h[i] for h in held]), return_counts=True), parts)
            held.clear()

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i in range(0, len(texts), 1000):
                tokens, starts = tokens_of(texts[i:i + 1000], hashes)
                held.append((tokens, pairs_of(tokens, starts)))
                size += len(tokens)
                if size >= FLUSH:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes the arrays of words and pairs; passes on what each word needs to know of its pairs."""
        for part, kind, (keys, counts) in _merged(batches, {"word": 1, "pair": 1}):
            arrays.save(kind, part, keys, count=counts.astype(np.uint32))
            sizes = [int(counts.sum()), len(keys), *(int((counts == k).sum()) for k in (1, 2, 3, 4))]
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([kind]), pa.array([b""], pa.binary()),
                                              pa.array([np.array(sizes, np.int64).tobytes()], pa.binary())], schema=BLOCK)
            if kind == "pair":
                pair = keys * UNSPREAD
                first, second = pair >> np.uint64(32) << np.uint64(32), pair << np.uint64(32)
                own = np.array([counts, counts == 1, counts == 2, counts > 2, np.zeros(len(keys), np.int64)])
                other = np.zeros_like(own)
                other[4] = 1
                words, *sums = _summed(np.concatenate([first, second]), *np.concatenate([own, other], axis=1))
                yield _blocks("stat", words, np.array(sums), parts)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, kind, (keys, *columns) in _merged(batches, {"stat": len(WORD_COLUMNS)}):
            arrays.save(kind, part, keys, **dict(zip(WORD_COLUMNS, columns)))
            before = columns[4]
            sizes = [int(before.sum()), len(keys), *(int((before == k).sum()) for k in (1, 2, 3, 4)), int((before > 2).sum())]
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([kind]), pa.array([b""], pa.binary()),
                                              pa.array([np.array(sizes, np.int64).tobytes()], pa.binary())], schema=BLOCK)

    def totals(table: DataFrame, kind: str, length: int) -> np.ndarray:
        """Sums of the few numbers that each range reports: one row for each."""
        found = table.filter((F.col("part") == -1) & (F.col("kind") == kind)).select("counts").collect()
        return sum((np.frombuffer(r[0], np.int64) for r in found), np.zeros(length, np.int64))

    counted = texts_of(docs).select("text").mapInArrow(count, BLOCK_DDL)
    merged = store.put("merged", counted.repartitionById(parts, F.col("part")).mapInArrow(merge, BLOCK_DDL))
    stats = merged.filter("part >= 0").repartitionById(parts, F.col("part")).mapInArrow(finish, BLOCK_DDL)
    stats = store.put("stats", stats)
    words, pairs, lower = totals(merged, "word", 6), totals(merged, "pair", 6), totals(stats, "stat", 7)
    by = discounts(lower[2:6].tolist())
    types = int(pairs[1])
    rest = (by[0] * lower[2] + by[1] * lower[3] + by[2] * lower[6]) / types if types else 1.0
    return Model(arrays, int(words[0]), int(words[1]), types, discounts(pairs[2:6].tolist()), by, float(rest))


SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def scores(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every whole text, by single words (base_score) and by the model (score)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for i in range(0, len(batch), 2000):
                piece = batch.slice(i, 2000)
                tokens, starts = tokens_of(piece.column("text").to_pylist(), hashes)
                known = model.word_counts(tokens)
                base = np.log10((known + 1) / (model.tokens + model.vocabulary + 1))
                sums = [np.add.reduceat(v, starts) for v in ((known > 0).astype(np.int64), base, model.log10(tokens, starts))]
                lengths = np.diff(np.append(starts, len(tokens)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array(lengths), pa.array(sums[0]),
                     pa.array(np.full(len(starts), model.tokens)), pa.array(sums[1]), pa.array(sums[2])], schema=SCORES)

    return texts_of(docs).mapInArrow(scored, "doc_id long, n_tokens long, n_known long, train_tokens long,"
                                             " base_score double, score double")
