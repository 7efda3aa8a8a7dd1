"""Removing byte strings that an earlier document has already, by ordering suffixes.

Suffixes are ordered deep-shallow: multikey quicksort on eight bytes at a time down to a shallow
depth, then blind tries for the few groups that still agree. A blind trie keeps only the places
where its strings branch, so a string is compared with one other in full, however many there are.

Defined results: a null or empty text has no bytes; texts shorter than the length are kept whole;
a row without a doc_id counts as later than all others; rows that repeat an id don't affect each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.common import texts_of
from tillflow.llm.repeats import NO_ID, find_repeats

#: Bytes compared before blind tries take over.
SHALLOW = 24


class BlindTrie:
    """Distinct strings of one length, by the places where they branch."""

    def __init__(self, first: bytes):
        self.root: bytes | tuple[int, dict] = first

    def add(self, string: bytes) -> None:
        node = self.root
        while isinstance(node, tuple):  # blindly: bytes between the branches aren't looked at
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node == string:
            return
        differ = int.from_bytes(node) ^ int.from_bytes(string)
        depth = len(string) - (differ.bit_length() + 7) // 8
        above, at = None, self.root
        while isinstance(at, tuple) and at[0] < depth:
            above, at = at, at[1][string[at[0]]]
        if isinstance(at, tuple) and at[0] == depth:
            at[1][string[depth]] = string
            return
        branch = (depth, {node[depth]: at, string[depth]: string})
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def in_order(self) -> Iterator[bytes]:
        open_ = [self.root]
        while open_:
            node = open_.pop()
            if isinstance(node, tuple):
                open_ += [node[1][c] for c in sorted(node[1], reverse=True)]
            else:
                yield node


def order_suffixes(units: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """starts in the order of the `length` bytes from there, and a number for each distinct string."""
    data = units.tobytes() + bytes(8)
    eight = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    ordered, new = starts.copy(), np.zeros(len(starts), bool)
    new[:1] = True
    shallow = min(SHALLOW, length // 8 * 8)
    for depth in range(0, shallow, 8):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        key, group = eight[ordered[tied] + depth].astype(np.uint64), np.cumsum(new)[tied]
        order = np.lexsort((key, group))
        ordered[tied], key = ordered[tied[order]], key[order]
        new[tied[1:]] |= key[1:] != key[:-1]
    ends = np.append(np.flatnonzero(new), len(new))
    for a, b in zip(ends[:-1][np.diff(ends) > 1].tolist(), ends[1:][np.diff(ends) > 1].tolist()):
        same: dict[bytes, list[int]] = {}
        for p in ordered[a:b].tolist():
            same.setdefault(data[p + shallow:p + length], []).append(p)
        if len(same) > 1:
            strings = iter(same)
            trie = BlindTrie(next(strings))
            for s in strings:
                trie.add(s)
            for s in trie.in_order():
                ordered[a:a + len(same[s])] = same[s]
                new[a] = True
                a += len(same[s])
    return ordered, np.cumsum(new)


def byte_units() -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Texts as UTF-8 bytes laid end to end."""

    def units(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        data = [t.encode() for t in texts]
        return np.frombuffer(b"".join(data), np.uint8), np.fromiter(map(len, data), np.int64, len(data))

    return units


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                    ("kept", pa.binary())])


def without_earlier_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each text without the strings of `length` bytes that start in a smaller doc_id too.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (bytes, in order).
    """
    found = find_repeats(docs, length, 20, byte_units, order_suffixes, earlier=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, units, lengths in found.batches(batches):
            gone = found.covered(ids, units, lengths)
            ends = np.cumsum(lengths)
            records = []
            for i, a, b in zip(ids.tolist(), (ends - lengths).tolist(), ends.tolist()):
                own, text = gone[a:b], units[a:b]
                removed = int(own.sum())
                runs = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum()) if removed else 0
                records.append((None if i == NO_ID else i, b - a, removed, runs,
                                (text[~own] if removed else text).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), SCHEMA)], schema=SCHEMA)

    return texts_of(docs).mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
