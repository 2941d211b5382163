"""Balanced contiguous shards by minimax partition.

Rows with equal texts form an atomic group that must stay together.  The groups lie in one order (by
the hash of their text, which mixes sources and languages), and each shard takes a contiguous run of
them.  The cuts are those of the smallest capacity that suffices: a binary search over capacities, in
which each candidate is checked greedily by filling one shard after the other.

The search needs few numbers.  The group ends are summarised in cells (first end, last end), which
bound what a greedy step can reach from below and from above; the cells that leave the answer open are
divided again until the smallest capacity and its cuts are exact.  The driver holds a bounded number
of cells, never the groups.

A group larger than a fair share gets a shard of its own, so that one large group does not leave other
shards empty.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixlens.llm.common import stored

#: Cells the driver holds at a time.
CELLS = 1 << 15
#: Leading hex digits of the text hash that split the running sums into independent parts.
PART_DIGITS = 3


@dataclass(frozen=True)
class Cell:
    """Group ends between ``low`` and ``high``, both of which are group ends themselves."""

    low: int
    high: int


def _reach(cells: list[Cell], lows: list[int], limit: int) -> tuple[int, int]:
    """Bounds of the last group end at or below ``limit``."""
    cell = cells[bisect_right(lows, limit) - 1]
    return (cell.high, cell.high) if cell.high <= limit else (cell.low, limit)


def _fill(cells: list[Cell], lows: list[int], shards: int, capacity: int, side: int) -> list[int]:
    """Where each shard ends if every one is filled up to ``capacity``; ``side`` 0 is the lower bound."""
    ends = [0]
    for _ in range(shards):
        ends.append(_reach(cells, lows, ends[-1] + capacity)[side])
    return ends[1:]


def _smallest(cells: list[Cell], lows: list[int], shards: int, total: int, side: int) -> int:
    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        if _fill(cells, lows, shards, middle, side)[-1] >= total:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """The last group end of each shard under the smallest feasible capacity.

    ``ends`` holds the running total ``stop`` of each group in order.
    """
    cells, spans = [Cell(0, 0)], [Cell(1, total)]
    while spans:
        width, part = CELLS // len(spans), F.lit(None)
        for i, span in enumerate(spans):
            step = -(-(span.high - span.low + 1) // width)
            part = F.when(F.col("stop").between(span.low, span.high),
                          F.floor((F.col("stop") - span.low) / step) + i * width).otherwise(part)
        found = (ends.where(" or ".join(f"stop between {c.low} and {c.high}" for c in spans))
                 .groupBy(part.alias("part")).agg(F.min("stop"), F.max("stop")).collect())
        cells = sorted([*cells, *(Cell(r[1], r[2]) for r in found)], key=lambda c: c.low)
        lows = [c.low for c in cells]
        least, most = (_smallest(cells, lows, shards, total, side) for side in (1, 0))
        reached = zip([0, *_fill(cells, lows, shards, least, 0)], [0, *_fill(cells, lows, shards, most, 1)])
        ranges = [(low + least, high + most) for low, high in list(reached)[:-1]]
        settled, spans, joins = [], [], False
        for cell in cells:
            unclear = cell.low < cell.high and any(cell.low <= high and cell.high > low for low, high in ranges)
            if not unclear:
                settled.append(cell)
            elif joins:
                spans[-1] = Cell(spans[-1].low, cell.high)
            else:
                spans.append(cell)
            joins = unclear
        cells = settled
    return _fill(cells, lows, shards, most, 0)


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its size, text checksum, shard and place in the shard.

    Size is the text's UTF-8 length plus one; a null text counts as empty.  Returns ``id_col``,
    ``size``, ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each
    shard).  Repeated rows have equal texts and so share a shard, each with its own slot.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                              F.crc32(body).alias("crc"), F.sha2(body, 256).alias("key"),
                              F.monotonically_increasing_id().alias("row")), "shard-rows")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone, left = [], total
    for key, size in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if size * (shards - len(alone)) <= left:
            break
        alone.append(key)
        left -= size
    shard = _ordered_shard(groups.where(~F.col("key").isin(alone)) if alone else groups, left, shards - len(alone))
    for i, key in enumerate(alone):
        shard = F.when(F.col("key") == key, shards - 1 - i).otherwise(shard)
    return _numbered(rows.withColumn("shard", shard.cast("int"))).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def _ordered_shard(groups: DataFrame, total: int, shards: int) -> Column:
    """The shard of a text hash, by the hashes at which the cuts fall."""
    if total == 0:
        return F.lit(0)
    part = F.substring("key", 1, PART_DIGITS)
    parts = groups.groupBy(part.alias("part")).agg(F.sum("size").alias("size")).orderBy("part").collect()
    before, sums = {}, 0
    for name, size in parts:
        before[name], sums = sums, sums + size
    offsets = groups.sparkSession.createDataFrame(list(before.items()), "part string, before long")
    running = F.sum("size").over(Window.partitionBy("part").orderBy("key"))
    ends = stored(groups.withColumn("part", part).withColumn("stop", running).join(F.broadcast(offsets), "part")
                  .select("key", (F.col("stop") + F.col("before")).alias("stop")), "shard-ends")
    cuts = sorted(set(minimax_cuts(ends, total, shards)))
    keys = [r["key"] for r in ends.where(F.col("stop").isin(cuts[:-1])).orderBy("stop").collect()] if cuts[1:] else []
    return sum(((F.col("key") > key).cast("int") for key in keys), F.lit(0))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``: gapless numbers in each shard, counted in chunks of input order."""
    chunked = rows.withColumn("chunk", F.shiftright("row", 15))
    counts = chunked.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(
        Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row")) - 1
    return chunked.withColumn("place", place).join(before, ["shard", "chunk"]).withColumn(
        "slot", (F.col("before") + F.col("place")).cast("long"))
