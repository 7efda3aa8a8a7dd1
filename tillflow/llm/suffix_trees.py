"""Removing word sequences that occur more than once anywhere in a corpus, by suffix trees.

Suffixes (by words) are split by prefixes of variable length: a prefix is made longer until
its suffixes fit in memory. Each group becomes one subtree, built from its top: at each depth the suffixes that
still agree branch on their next word. Nodes with several suffixes at the full depth are the repeats.

Defined results: a null or empty text has no words; texts with fewer words than a window are kept whole;
repeated rows repeat each other and lose all that a window covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.common import WordHashes, texts_of, words_of
from tillflow.llm.repeats import NO_ID, find_repeats

#: Suffixes in one subtree.
IN_MEMORY = 2_000_000


def prefix_groups(units: np.ndarray, starts: np.ndarray, length: int, most: int = IN_MEMORY,
                  depth: int = 0) -> Iterator[tuple[np.ndarray, int]]:
    """Suffixes that share a prefix of so many words, as few words as make the group fit; small ones together."""
    if len(starts) <= most or depth == length:
        yield starts, depth
        return
    words = units[starts + depth]
    order = np.argsort(words, kind="stable")
    starts, words = starts[order], words[order]
    ends = np.append(np.flatnonzero(np.diff(words, prepend=~words[:1])), len(words)).tolist()
    begin = 0
    for a, b in zip(ends[:-1], ends[1:]):
        if b - begin > most and a > begin:
            yield starts[begin:a], depth
            begin = a
        if b - a > most:
            yield from prefix_groups(units, starts[a:b], length, most, depth + 1)
            begin = b
    if begin < len(starts):
        yield starts[begin:], depth


def subtree(units: np.ndarray, starts: np.ndarray, length: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of a subtree in order, and where a new node of full depth begins."""
    ordered, new = starts.copy(), np.zeros(len(starts), bool)
    new[:1] = True
    open_ = np.arange(len(starts))  # leaves below a node that several share
    for at in range(depth, length):
        open_ = open_[~(new[open_] & np.append(new, True)[open_ + 1])]
        if not len(open_):
            break
        word, node = units[ordered[open_] + at], np.cumsum(new)[open_]
        differs = (word[1:] != word[:-1]) & (node[1:] == node[:-1])
        if differs.any():  # otherwise no node branches at this depth
            order = np.lexsort((word, node))
            ordered[open_], word = ordered[open_[order]], word[order]
            new[open_[1:]] |= word[1:] != word[:-1]
    return ordered, new


def order_by_subtrees(units: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """starts with those next to each other that agree on `length` words, and a number for each sequence."""
    trees = [subtree(units, group, length, depth) for group, depth in prefix_groups(units, starts, length)]
    if not trees:
        return starts, starts
    return np.concatenate([t[0] for t in trees]), np.cumsum(np.concatenate([t[1] for t in trees]))


def word_units() -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Hashes of the texts' words laid end to end."""
    hashes = WordHashes()

    def units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [words_of(t) for t in texts]
        return hashes.of([w for ws in words for w in ws]), np.fromiter(map(len, words), np.int64, len(words))

    return units


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def without_repeated_sequences(docs: DataFrame, length: int = 35) -> DataFrame:
    """The words of each text that are in no window of `length` words that occurs anywhere else.

    Returns doc_id, n_words, n_removed and kept (words joined by one space).
    """
    found = find_repeats(docs, length, 10, word_units, order_by_subtrees, earlier=False)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, units, lengths in found.batches(batches):
            gone = found.covered(ids, units, lengths)
            ends = np.cumsum(lengths)
            records = []
            for i, text, a, b in zip(ids.tolist(), texts, (ends - lengths).tolist(), ends.tolist()):
                words, own = words_of(text), gone[a:b]
                if own.any():
                    words = [words[k] for k in np.flatnonzero(~own).tolist()]
                records.append((None if i == NO_ID else i, b - a, b - a - len(words), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), SCHEMA)], schema=SCHEMA)

    return texts_of(docs).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")
