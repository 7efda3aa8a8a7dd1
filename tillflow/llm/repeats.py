"""Finding stretches of a given length that occur more than once in a corpus.

Texts are sequences of units (bytes or words). Every window of `length` units belongs to an anchor: the
smallest hash among its short subsequences. Equal windows have equal anchors, wherever they stand.
Neighbouring windows with the same anchor form a cell, and every window is in exactly one cell.

1. Cells are counted by anchor and content. A cell that occurs once, with an anchor that no other
   cell has, holds no repeated window. One that occurs again is repeated as a whole.
2. What remains are cells whose content differs but whose anchor is shared, as at the ends of a
   repeated passage. One copy of each goes to the task of its anchor, where all its windows are
   suffixes to be ordered; `order` (given by the caller) groups those that agree over the length.
3. Each text reads off which of its windows are repeated.

Texts stay where they are: only hashes, and the few cells of step 2, move over the network. Equal cells
are combined before they do. Verdicts are sorted arrays that tasks map into memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import SortedArrays, part_of
from tillflow.llm.common import mix, scratch, shuffle_width, texts_of

FACTOR = 0xD1342543DE82EF95
#: Units handled at a time, and cells held before a task sends them on.
BATCH, FLUSH = 1 << 20, 1 << 21
NO_ID = 2**63 - 1
LOW, PLACE = np.uint64(0xFFFFFFFF), np.uint64(0xFFFFF)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of the hash factor and of its inverse."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((FACTOR, pow(FACTOR, -1, 2**64))):
            table = np.full(max(n, BATCH + 1), factor, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table)
    return _powers


class Hashes:
    """Hashes of any stretches of a sequence, from sums over its beginnings."""

    def __init__(self, units: np.ndarray):
        up, self.down = powers(len(units) + 1)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum((units.astype(np.uint64) + np.uint64(1)) * up[:len(units)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def every(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


@dataclass
class Cells:
    """Cells of some texts laid end to end: text number, first and last window, anchor and content.

    several: whether the cell has its anchor more than once, so that its own windows may be equal.
    """
    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    several: np.ndarray
    hashes: Hashes | None


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbouring values."""
    done, span = values, 1
    while 2 * span <= width:
        done = np.minimum(done[:-span], done[span:])
        span *= 2
    return np.minimum(done[:len(values) - width + 1], done[width - span:]) if span < width else done


def cells_of(units: np.ndarray, lengths: np.ndarray, length: int, anchor: int) -> Cells:
    none = np.zeros(0, np.int64)
    if len(units) < length:
        return Cells(none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool), None)
    hashes = Hashes(units)
    # The low bits tell where an anchor stands, counted from either side: they differ if it stands there twice.
    short = hashes.every(anchor) & ~PLACE
    place = np.arange(len(short), dtype=np.uint64) & PLACE
    leftmost, rightmost = (least_of(short | p, length - anchor + 1) for p in (place, PLACE - place))
    least = leftmost & ~PLACE
    ends = np.cumsum(lengths)
    inside = np.repeat(ends, lengths)[:len(least)] - np.arange(len(least)) >= length
    windows = np.flatnonzero(inside)
    least = least[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (least[1:] != least[:-1]) | (windows[1:] != windows[:-1] + 1)
    at = np.flatnonzero(new)
    first, last = windows[at], windows[np.append(at[1:], len(windows)) - 1] if len(at) else windows
    content = mix(hashes.of(first, last + length) + (last - first).astype(np.uint64))
    several = leftmost[first] & PLACE != PLACE - (rightmost[last] & PLACE)
    return Cells(np.searchsorted(ends, first, "right"), first, last, mix(least[at]), content, several, hashes)


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from first to last of each pair, and the number of their pair."""
    many = last - first + 1
    pair = np.repeat(np.arange(len(first)), many)
    return np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many) + first[pair], pair


Units = Callable[[], Callable[[list[str]], tuple[np.ndarray, np.ndarray]]]
#: Orders suffixes: (units, starts, length) to the starts in order and a number for each distinct stretch.
Order = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


@dataclass
class Repeats:
    """Which windows of a corpus occur more than once. earlier: only those in a text of smaller id count."""
    arrays: SortedArrays
    length: int
    anchor: int
    units: Units
    earlier: bool

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str], np.ndarray, np.ndarray]]:
        """Ids, texts, units laid end to end and their numbers, for some texts at a time."""
        units_of = self.units()
        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            texts = batch.column("text").to_pylist()
            sizes = np.cumsum([len(t) for t in texts]) // BATCH
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b:
                    yield ids[a:b], texts[a:b], *units_of(texts[a:b])

    def verdicts(self, ids: np.ndarray, cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each cell: repeated as a whole, needs a look at its windows, and is the copy to look at."""
        there, first, many, shared = self.arrays.find(
            "cell", cells.content, part_of(cells.anchor, self.arrays.parts), "first", "many", "shared")
        own = ids[cells.text]
        whole = there & ((first < own) if self.earlier else (many > 1))
        alone = cells.several & ~there if not self.earlier else np.zeros(len(there), bool)
        look = (shared > 0) | (cells.several & (not self.earlier))
        return whole, look, (there & (first == own)) | alone

    def covered(self, ids: np.ndarray, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Which units lie in a repeated window."""
        cells = cells_of(units, lengths, self.length, self.anchor)
        steps = np.zeros(len(units) + 1, np.int32)
        if cells.hashes is None or not len(cells.first):
            return steps[:-1] > 0
        whole, shared, _ = self.verdicts(ids, cells)
        np.add.at(steps, cells.first[whole], 1)
        np.add.at(steps, cells.last[whole] + self.length, -1)
        open_ = np.flatnonzero(shared & ~whole)
        windows, cell = ranges(cells.first[open_], cells.last[open_])
        keys = mix(cells.hashes.of(windows, windows + self.length))
        there, first = self.arrays.find("window", keys, part_of(cells.anchor[open_][cell], self.arrays.parts), "first")
        hit = there & (first < ids[cells.text[open_][cell]]) if self.earlier else there
        np.add.at(steps, windows[hit], 1)
        np.add.at(steps, windows[hit] + self.length, -1)
        return np.cumsum(steps[:-1]) > 0


def _by_part(part: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each key range, with its values packed."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(ends))
    data = {k: v[order] for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"part": pa.array(full, pa.int32())} | {
        k: pa.array([v[ends[p]:ends[p + 1]].tobytes() for p in full], pa.binary()) for k, v in data.items()})


def _unpacked(batches: Iterator[pa.RecordBatch], **kinds: type) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """What has arrived for each key range; a task usually has one."""
    held: dict[int, list] = {}
    for batch in batches:
        for part, *columns in zip(*(batch.column(c).to_pylist() for c in ("part", *kinds))):
            held.setdefault(part, []).append([np.frombuffer(c, k) for c, k in zip(columns, kinds.values())])
    while held:
        part, rows = held.popitem()
        yield part, {k: np.concatenate([r[i] for r in rows]) for i, k in enumerate(kinds)}


def _combined(anchor: np.ndarray, content: np.ndarray, first: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal cells as one: the smallest id and the number of copies, in order of content."""
    order = np.lexsort((first, content))
    content = content[order]
    at = np.flatnonzero(np.diff(content, prepend=~content[:1]))
    sums = np.add.reduceat(many[order].astype(np.int64), at) if len(at) else many
    return anchor[order][at], content[at], first[order][at], np.minimum(sums, 2).astype(np.uint8)


def find_repeats(docs: DataFrame, length: int, anchor: int, units: Units, order: Order, earlier: bool) -> Repeats:
    """Finds all windows of `length` units that occur more than once in texts."""
    spark = docs.sparkSession
    parts, store = shuffle_width(spark), scratch(spark)
    arrays = SortedArrays.within(store, parts)
    found = Repeats(arrays, length, anchor, units, earlier)
    texts = texts_of(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            a, c, f, m = _combined(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            return _by_part(part_of(a, parts), parts, anchor=(a & LOW).astype(np.uint32), content=c, first=f, many=m)

        for ids, _, us, lengths in found.batches(batches):
            cells = cells_of(us, lengths, length, anchor)
            held.append((cells.anchor, cells.content, ids[cells.text], np.ones(len(cells.text), np.uint8)))
            if sum(len(h[0]) for h in held) >= FLUSH:
                yield flush()
        if held:
            yield flush()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _unpacked(batches, anchor=np.uint32, content=np.uint64, first=np.int64, many=np.uint8):
            a, c, f, m = _combined(**x)
            by_anchor = np.argsort(a, kind="stable")
            same = a[by_anchor][1:] == a[by_anchor][:-1]
            shared = np.zeros(len(a), np.uint8)
            shared[by_anchor[1:][same]] = shared[by_anchor[:-1][same]] = 1
            keep = (m > 1) | (shared > 0)
            arrays.save("cell", part, c[keep], first=f[keep], many=m[keep], shared=shared[keep])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "cells": [int(keep.sum())],
                                              "open": [int(shared.sum())]})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The units of one copy of each cell that shares its anchor with others."""
        for ids, _, us, lengths in found.batches(batches):
            cells = cells_of(us, lengths, length, anchor)
            if not len(cells.first):
                continue
            _, shared, copy = found.verdicts(ids, cells)
            at = np.flatnonzero(shared & copy)
            at = at[np.unique(np.stack([cells.text[at].astype(np.uint64), cells.content[at]]), axis=1, return_index=True)[1]] if earlier else at
            part = part_of(cells.anchor[at], parts)
            at = at[np.argsort(part, kind="stable")]
            part = np.sort(part)
            ends = np.searchsorted(part, np.arange(parts + 1))
            rows = []
            for p in np.flatnonzero(np.diff(ends)):
                own = at[ends[p]:ends[p + 1]]
                places, _ = ranges(cells.first[own], cells.last[own] + length - 1)
                rows.append((p, us[places].tobytes(), (cells.last[own] - cells.first[own] + length).tobytes(),
                             ids[cells.text[own]].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))],
                                                 names=["part", "units", "sizes", "ids"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = units()([""])[0].dtype
        for part, x in _unpacked(batches, units=kind, sizes=np.int64, ids=np.int64):
            ends = np.cumsum(x["sizes"])
            starts, cell = ranges(ends - x["sizes"], ends - length)
            ordered, group = order(x["units"], starts, length)
            owner = np.zeros(len(x["units"]), np.int64)
            owner[starts] = x["ids"][cell]
            hashes = Hashes(x["units"])
            at = np.flatnonzero(np.diff(group, prepend=-1))
            first = np.minimum.reduceat(owner[ordered], at) if len(at) else owner[:0]
            last = np.maximum.reduceat(owner[ordered], at) if len(at) else owner[:0]
            again = (last > first) if earlier else np.diff(np.append(at, len(group))) > 1
            windows = ordered[at[again]]
            keys = mix(hashes.of(windows, windows + length))
            by_key = np.argsort(keys)
            arrays.save("window", part, keys[by_key], first=first[again][by_key])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "cells": [len(ends)], "open": [len(keys)]})

    counted = texts.mapInArrow(count, "part int, anchor binary, content binary, first binary, many binary")
    store.put("cells", counted.repartitionById(parts, F.col("part")).mapInArrow(judge, "part int, cells long, open long"))
    sent = texts.mapInArrow(send, "part int, units binary, sizes binary, ids binary")
    store.put("windows", sent.repartitionById(parts, F.col("part")).mapInArrow(compare, "part int, cells long, open long"))
    return found
