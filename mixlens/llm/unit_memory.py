"""Token ids of texts made of units (words or whole texts) that are each encoded once."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: What a remembered unit takes beside its characters, roughly.
UNIT_BYTES = 150


def take_runs(values: np.ndarray, sizes: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given ``runs`` of ``values`` one after the other, and their sizes; run *k* has ``sizes[k]`` values."""
    taken = sizes[runs]
    ends = np.cumsum(taken)
    shift = (np.cumsum(sizes) - sizes)[runs] - ends + taken
    return values[np.repeat(shift, taken) + np.arange(taken.sum())], taken


class UnitMemory:
    """Remembers the ids of units, up to about ``most_bytes`` of memory; beyond that it starts anew."""

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most_bytes: int = 60_000_000) -> None:
        self.learn, self.most_bytes = learn, most_bytes
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(itertools.count().__next__)  # a new unit gets the next number
        self.bytes, self.ids, self.sizes = 0, np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of units, and where each text's ids start and end among them."""
        if self.bytes > self.most_bytes:
            self.forget()
        known, before = self.known, len(self.known)
        codes = [np.fromiter(map(known.__getitem__, units), np.int32) for units in texts]
        ends = np.cumsum([0, *map(len, codes)])
        new = list(itertools.islice(known, before, None))
        if new:
            ids, sizes = self.learn(new)
            self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
            self.bytes += sum(map(len, new)) + UNIT_BYTES * len(new)
        flat, taken = take_runs(self.ids, self.sizes, np.concatenate([np.zeros(0, np.int32), *codes]))
        return flat, np.concatenate(([0], np.cumsum(taken)))[ends]


def portions(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose second column (texts, or bytes) has about ``size`` bytes in each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + size)) + 1
        yield batch.slice(start, stop - start)
        start = stop
