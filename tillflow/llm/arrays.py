"""Sorted arrays in the shared checkpoint folder, searched by tasks through memory maps.

Corpus statistics that every task must look up are split by key range. One task writes each range;
others map the file and search it, so no process holds more than the pages it touches. A file
appears only when it is complete, and a task that runs again writes the same one.

The folder in `spark.checkpoint.dir` must be a path that all executors mount.
"""

from __future__ import annotations

import mmap
import os
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np

from tillflow.sources.tables import TableStore


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Number of the key range that each 64-bit key falls in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


@lru_cache(maxsize=1 << 14)
def _mapped(path: str) -> np.ndarray | None:
    """The array in a file. Texts look up every key range again and again, so all ranges stay mapped.

    A map doesn't keep its file open: a process may map far more files than it may have open.
    """
    if not os.path.exists(path):
        return None
    with open(path, "rb") as f:
        np.lib.format.read_magic(f)
        shape, _, kind = np.lib.format.read_array_header_1_0(f)
        if not shape[0]:
            return np.zeros(0, kind)
        data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
        return np.frombuffer(data, kind, shape[0], f.tell())


@dataclass(frozen=True)
class SortedArrays:
    """Arrays named by what they hold and their key range: keys in order, and values for each."""
    folder: str
    parts: int

    @staticmethod
    def within(store: TableStore, parts: int) -> SortedArrays:
        where = urlparse(store.folder)
        if where.scheme not in ("", "file"):
            raise ValueError(f"arrays are mapped from spark.checkpoint.dir, which can't be in {where.scheme}:")
        folder = os.path.join(where.path, "arrays")
        os.makedirs(folder, exist_ok=True)
        return SortedArrays(folder, parts)

    def save(self, name: str, part: int, keys: np.ndarray, **values: np.ndarray) -> None:
        for what, array in {**values, "keys": keys}.items():
            path = os.path.join(self.folder, f"{name}-{part}-{what}.npy")
            own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}.npy"
            np.save(own, array)
            os.replace(own, path)

    def find(self, name: str, keys: np.ndarray, part: np.ndarray, *values: str) -> tuple[np.ndarray, ...]:
        """Whether each key is there, and its values (0 where it isn't). part: the key's range."""
        order = np.lexsort((keys, part))
        wanted, ranges = keys[order], part[order]
        there, out = np.zeros(len(keys), bool), [np.zeros(len(keys), np.int64) for _ in values]
        ends = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1)) if len(keys) else []
        for a, b in zip(ends[:-1], ends[1:]):
            stem = os.path.join(self.folder, f"{name}-{ranges[a]}")
            held = _mapped(f"{stem}-keys.npy")
            if held is None or not len(held):
                continue
            at = np.minimum(np.searchsorted(held, wanted[a:b]), len(held) - 1)
            hit = held[at] == wanted[a:b]
            there[order[a:b]] = hit
            for o, v in zip(out, values):
                o[order[a:b][hit]] = _mapped(f"{stem}-{v}.npy")[at[hit]]
        return there, *out
