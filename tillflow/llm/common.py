"""What the corpus operators share: reading texts, hashing words, scratch tables, tokenisers.

A null text counts as an empty one in every operator, and operators read only the columns they
name, so further columns of a corpus never clash with theirs.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.tables import TableStore

MIX_A, MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Pre-tokenisation pattern that belongs to the byte-level BPE rank files.
BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space that goes on for longer than the pattern above can look ahead safely.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id and text (never null), with the further columns asked for."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def hand_over_in_small_batches(spark: SparkSession) -> None:
    """Sets how many texts a Python worker gets at a time: they are far longer than most rows.

    Spark's own default would hold thousands of texts in memory several times over.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch(spark: SparkSession) -> TableStore:
    """A new folder for intermediate tables under the shared checkpoint folder."""
    return TableStore(spark)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * MIX_A
    h = (h ^ (h >> np.uint64(27))) * MIX_B
    return h ^ (h >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words (bytes), remembered up to a fixed number of distinct words."""

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= self.limit:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def words_of(text: str) -> list[bytes]:
    """Maximal runs of anything but ASCII white space, as UTF-8."""
    return text.encode("utf-8").split()


def rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Rows as tuples; few of them are Python objects at a time."""
    for batch in batches:
        for i in range(0, len(batch), 500):
            piece = batch.slice(i, 500)
            yield from zip(*(piece.column(n).to_pylist() for n in names))


def record_batches(records: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Packs tuples into record batches of bounded length."""
    held: list[tuple] = []

    def pack() -> pa.RecordBatch:
        columns = zip(*held) if held else ((),) * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for r in records:
        held.append(r)
        if len(held) == size:
            yield pack()
            held.clear()
    if held:
        yield pack()


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


@lru_cache(maxsize=1)
def bpe(path: str):
    """The byte-level BPE encoder of a rank file, and the number of bytes of each token id.

    Tasks call forget_encoders() at their end, so that workers kept for other work don't hold it.
    """
    import tiktoken

    ranks = _ranks(path)
    end = max(ranks.values()) + 1
    encoder = tiktoken.Encoding("ranks", pat_str=BPE_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: end})
    widths = np.zeros(end + 1, np.int64)
    for token, i in ranks.items():
        widths[i] = len(token)
    widths[end] = len(END_OF_TEXT)
    return encoder, widths


@lru_cache(maxsize=1)
def _one_piece(path: str):
    """The same encoder, taking all it gets as one unit of the pre-tokeniser."""
    import tiktoken

    return tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=_ranks(path), special_tokens={})


def forget_encoders() -> None:
    bpe.cache_clear()
    _one_piece.cache_clear()


def encoded(text: str, path: str) -> np.ndarray:
    """Token ids of a text of any kind.

    The pre-tokeniser takes white space as one unit, but for the last character if something visible
    follows. Extremely long white space is cut out by that rule, as the pattern can't match it.
    """
    encoder, parts, start = bpe(path)[0], [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        parts += [encoder.encode_to_numpy(text[start:space.start()], allowed_special={END_OF_TEXT}),
                  _one_piece(path).encode_to_numpy(text[space.start():end])]
        start = end
    last = encoder.encode_to_numpy(text[start:], allowed_special={END_OF_TEXT})
    return np.concatenate([*parts, last]) if parts else last


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
