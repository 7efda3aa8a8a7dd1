"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases a Lempel-Ziv-78 compressor would put into its dictionary. The
phrases are hashed, and the smallest hashes are the document's fingerprint. Two texts that help
to compress each other share phrases, so the share of common minimum hashes tells how alike
they are (1 for equal texts, near 0 for unrelated ones).

`edited_pairs` compares each document with an edited version of itself and with its neighbour,
which measures how well the fingerprint tells a changed copy from another text.

Defined results: a null text is an empty one; an empty text has an empty fingerprint, which is
fully like another empty one. Repeated ids are ordered by text; a null id comes after all others.
A corpus of one document is its own
neighbour. An empty corpus gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import mix, record_batches, rows, shuffle_width, texts_of

#: Minimum hashes kept for each document, of 32 bits each.
KEPT = 128
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def extend(text: str, known: set[str], start: str = "") -> tuple[list[str], str]:
    """New phrases of text, given the phrases known and an unfinished phrase; and what is left unfinished."""
    add, found, phrase = known.add, [], start
    keep = found.append
    for c in text:
        phrase += c
        if phrase not in known:
            add(phrase)
            keep(phrase)
            phrase = ""
    return found, phrase


def smallest_hashes(phrases: list[str], keep: int = KEPT) -> np.ndarray:
    """The smallest 32-bit hashes of distinct phrases, ascending."""
    if not phrases:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, phrases), np.int64, len(phrases))
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    hashes = np.add.reduceat((codes + np.uint64(1)) * _POWERS[place % len(_POWERS)], starts)
    short = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    if len(short) > 4 * keep:
        short = np.partition(short, 2 * keep)[: 2 * keep]
    return np.unique(short)[:keep]


def likeness(a: np.ndarray, b: np.ndarray, keep: int = KEPT) -> float:
    """Estimated share of common phrases, from the smallest hashes of the union."""
    both = np.sort(np.concatenate([a, b]))
    if not len(both):
        return 1.0
    twice = both[1:] == both[:-1]
    last = np.unique(both)[:keep][-1]
    shared = int(np.count_nonzero(twice & (both[1:] <= last)))
    return shared / min(keep, len(both) - int(np.count_nonzero(twice)))


def fingerprint(text: str) -> np.ndarray:
    return smallest_hashes(extend(text, set())[0])


def edited_text(text: str, following: str) -> str:
    """text with its last third replaced by as much of the start of the following text."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _both(text: str, following: str) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of text and of its edited version; their common beginning is parsed once."""
    third, known = len(text) // 3, set()
    cut = len(text) - third
    common, open_phrase = extend(text[:cut], known)
    own, _ = extend(text[cut:], known, open_phrase)
    known.difference_update(own)
    other, _ = extend(following[:third], known, open_phrase)
    return smallest_hashes(common + own), smallest_hashes(common + other)


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _hex(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the one after it; a slice of the corpus ends with rows only looked at."""

    def records() -> Iterator[tuple]:
        before = waiting = None
        for ahead, doc_id, text in rows(batches, "ahead", "doc_id", "text"):
            if before is not None:
                own, edited = _both(before[1], text)
                if waiting is not None:
                    yield (*waiting[0], likeness(waiting[1], own))
                changed = hashlib.sha256(edited_text(before[1], text).encode()).hexdigest()
                waiting = ((before[0], len(before[1]), changed, _hex(own), _hex(edited), likeness(own, edited)), own)
                if ahead:
                    yield (*waiting[0], likeness(own, fingerprint(text)))
                    waiting = None
            before = None if ahead else (doc_id, text)

    yield from record_batches(records(), SCHEMA)


def edited_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited version, and their likeness to each other and the neighbour.

    Neighbours follow each other in descending doc_id, and the first follows the last. The corpus is
    cut into slices of consecutive ids, one to a task; each slice also gets the row that follows it,
    so that texts move over the network once.
    """
    spark = docs.sparkSession
    keyed = texts_of(docs).withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))))
    slices = shuffle_width(spark)
    marks = keyed.agg(F.percentile_approx("place", [i / slices for i in range(1, slices + 1)], 10 * slices)).first()[0]
    ends = np.unique(np.array(marks or [0], np.int64))

    @F.pandas_udf("array<struct<part:int,ahead:boolean>>")
    def slices_of(place: pd.Series) -> pd.Series:
        at = np.searchsorted(ends, place.to_numpy())
        last = ends[at] == place.to_numpy()
        return pd.Series([[(int(i), False), (int((i + 1) % len(ends)), True)] if end else [(int(i), False)]
                          for i, end in zip(at, last)])

    dealt = keyed.withColumn("slice", F.explode(slices_of("place"))).select("slice.*", "place", "doc_id", "text")
    ordered = (dealt.repartitionById(len(ends), F.col("part"))
               .sortWithinPartitions("ahead", F.desc("place"), "text"))
    return ordered.select("ahead", "doc_id", "text").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
                   " near_edited double, near_next double")
