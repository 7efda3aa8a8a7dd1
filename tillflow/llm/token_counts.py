"""Exact token counts, also for documents too long to encode in one go.

A long document is encoded in chunks that overlap. In an overlap both encodings are compared: they
are spliced at a place where both have a token start and where the text proves that tokens never
reach across (a space before a visible character always begins a new unit of the pre-tokeniser,
whatever stands around it). If an overlap has no such place, it is doubled until it has one or the
document ends. The sum of the spliced parts equals the count of the whole text.

Defined results: a null or empty text has no bytes and no tokens; every row is counted on its own,
also with repeated or null ids; an empty corpus gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.common import bpe, encoded, forget_encoders, record_batches, rows, texts_of

SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def _starts(text: str, ranks: str) -> np.ndarray:
    """Byte offset at which each token of text starts, and the end."""
    return np.concatenate([[0], np.cumsum(bpe(ranks)[1][encoded(text, ranks)])])


def _stable(text: str, start: int, end: int) -> Iterator[int]:
    """Places from start on where no token can reach across: spaces before a visible character."""
    at = text.find(" ", start, end)
    while at >= 0:
        if at + 1 < end and not text[at + 1].isspace():
            yield at
        at = text.find(" ", at + 1, end)


def count_tokens(text: str, ranks: str, chunk: int = 32_768, overlap: int = 256) -> int:
    """Tokens of text, encoding at most about `chunk` characters at a time."""
    if len(text) <= chunk:
        return len(encoded(text, ranks))
    total, start = 0, 0
    end, starts = chunk, _starts(text[:chunk], ranks)
    while end < len(text):
        shared, splice = overlap, None
        while splice is None and shared < 2 * (end - start):
            begin = max(start + 1, end - shared)
            reached = min(len(text), begin + max(chunk, 2 * shared))
            following = _starts(text[begin:reached], ranks)
            lead = len(text[start:begin].encode())
            tried = ((p, _splice(text, begin, p, starts, following, lead)) for p in _stable(text, begin, end))
            splice = next((x for x in tried if x[1]), None)
            shared *= 2
        if splice:
            start, (kept, skipped) = splice
            total, end, starts = total + kept, reached, following[skipped:] - following[skipped]
        else:  # no such place in all that is open: encode twice as much in one go
            end = min(len(text), end + max(chunk, end - start))
            starts = _starts(text[start:end], ranks)
    return total + len(starts) - 1


def _splice(text: str, begin: int, place: int, left: np.ndarray, right: np.ndarray, lead: int) -> tuple[int, int] | None:
    """Tokens before place in either encoding, if both have a token that starts there."""
    inside = len(text[begin:place].encode())
    i, j = np.searchsorted(left, lead + inside), np.searchsorted(right, inside)
    if i < len(left) and j < len(right) and left[i] == lead + inside and right[j] == inside:
        return int(i), int(j)
    return None


def token_counts(docs: DataFrame, ranks: str) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text. Nothing is shuffled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from record_batches(((doc_id, len(text.encode()), count_tokens(text, ranks))
                                   for doc_id, text in rows(batches, "doc_id", "text")), SCHEMA)
        forget_encoders()

    return texts_of(docs).mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
