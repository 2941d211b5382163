"""Benchmark decontamination by greedy string tiling.

A document is compared with every benchmark item it shares a run of words with.  Running Karp-Rabin
hashes over ``min_match`` words find the shared seeds; neighbouring seeds join into maximal matches;
then the longest match is marked first, and again, without overlap in either text, until none of
``min_match`` words is left.  The marked share of the item is its coverage.  As tiles may stand in any
order, a passage that was cut up and rearranged is found as well as a verbatim one.  An item of fewer
than ``min_match`` words is one seed as a whole and must stand in the text word for word.

The benchmark is the query set: it is taken in blocks of bounded size, and each block travels to the
documents, so documents are never shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Characters of benchmark text that one block holds, unless a single item is longer.
BLOCK_CHARS = 4_000_000


def rolling_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of each run of ``width`` word numbers."""
    total = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for j in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + ids[j:j + len(total)].astype(np.uint64) + np.uint64(1)
    return total ^ (total >> np.uint64(32))


def tiles(matches: list[tuple[int, int, int]], min_match: int) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles (item position, text position, length), longest first.

    ``matches`` are maximal.  Of equal lengths, the one that starts first in the item wins.
    """
    queue = [(-n, a, b) for a, b, n in matches]
    heapq.heapify(queue)
    in_item, in_text, found = set(), set(), []
    while queue:
        n, a, b = heapq.heappop(queue)
        free = [a + j not in in_item and b + j not in in_text for j in range(-n)]
        if all(free):
            found.append((a, b, -n))
            in_item.update(range(a, a - n))
            in_text.update(range(b, b - n))
            continue
        start = 0
        for j, ok in enumerate([*free, False]):
            if not ok:
                if j - start >= min_match:
                    heapq.heappush(queue, (start - j, a + start, b + start))
                start = j + 1
    return found


class SeedIndex:
    """The seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]], min_match: int) -> None:
        self.width, self.items, self.words = min_match, [], {}
        hashes, owners, places, short = [], [], [], {}
        for key, text in items:
            ids = np.array([self.words.setdefault(w, len(self.words)) for w in WORD.findall(text.lower())], np.int64)
            seeds = rolling_hashes(ids, min_match)
            hashes.append(seeds)
            owners.append(np.full(len(seeds), len(self.items)))
            places.append(np.arange(len(seeds)))
            if 0 < len(ids) < min_match:
                short.setdefault(len(ids), []).append((rolling_hashes(ids, len(ids))[0], len(self.items)))
            self.items.append((key, len(ids)))
        self.short = {n: tuple(map(np.array, zip(*found))) for n, found in short.items()}
        joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners, self.places = (np.concatenate(x)[order] if x else order for x in (owners, places))

    def compare(self, text: str) -> Iterator[tuple]:
        """Item key, its words, covered words, tiles and longest tile, for each item with a match."""
        ids = np.array([self.words.get(w, -1) for w in WORD.findall(text.lower())], np.int64)
        gaps = np.concatenate(([0], np.cumsum(ids < 0)))

        def known(width: int) -> np.ndarray:
            """Where runs of ``width`` words start that the benchmark all knows."""
            return np.flatnonzero(gaps[width:] == gaps[:-width]) if len(ids) >= width else ids[:0]

        for size, (wholes, owners) in self.short.items():
            for k in owners[np.isin(wholes, rolling_hashes(ids, size)[known(size)])]:
                yield self.items[k][0], size, size, 1, size
        spots = known(self.width)
        if not len(spots):
            return
        seeds = rolling_hashes(ids, self.width)[spots]
        low, high = np.searchsorted(self.hashes, seeds), np.searchsorted(self.hashes, seeds, "right")
        counts = high - low
        if not counts.any():
            return
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, a, b = self.owners[at], self.places[at], np.repeat(spots, counts)
        order = np.lexsort((a, b - a, item))
        item, a, b = item[order], a[order], b[order]
        new = np.concatenate(([True], (np.diff(item) != 0) | (np.diff(b - a) != 0) | (np.diff(a) != 1)))
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(a))) + self.width - 1
        for k in np.unique(item[starts]):
            mine = item[starts] == k
            found = tiles(list(zip(a[starts][mine].tolist(), b[starts][mine].tolist(), lengths[mine].tolist())), self.width)
            key, size = self.items[k]
            yield key, size, sum(n for *_, n in found), len(found), max(n for *_, n in found)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    block, chars = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()).select(item_col, text_col).distinct()
    for key, text in rows.toLocalIterator():
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((key, text))
        chars += len(text)
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_match: int = 5,
               min_coverage: float = 0.7) -> DataFrame:
    """Pairs of a document and a benchmark item that it covers to at least ``min_coverage``.

    Words are compared in lower case without punctuation.  An item of fewer than ``min_match`` words
    matches where all its words stand in a row.  Null texts match nothing, nor do items without a word.
    Repeated documents give repeated rows, repeated items one.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where(F.col("body").isNotNull())
    id_kind = source.schema[0].dataType.simpleString()
    item_kind = benchmark.select(item_col).schema[0].dataType.simpleString()
    schema = (f"id {id_kind}, item {item_kind}, item_words long, covered_words long, n_tiles long, "
              "longest_tile long, coverage double")
    names = [part.split()[0] for part in schema.split(", ")]
    out = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = SeedIndex(shared.value, min_match)
            for batch in batches:
                rows = [(key, *found, found[2] / found[1])
                        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                        for found in index.compare(text) if found[2] >= min_coverage * found[1]]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

        out = out.unionByName(source.mapInArrow(run, schema))
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that cover a benchmark item; rows with a null id are kept."""
    leaked = find_leaks(docs, benchmark, id_col, **options).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)
