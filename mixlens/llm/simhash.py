"""Near-duplicate groups by SimHash fingerprints and covering locality-sensitive hashing.

Each text becomes a 64-bit fingerprint: a majority vote, bit by bit, over the hashes of its word
shingles.  Fingerprints within ``radius`` bits are linked, and linked documents form a group.

**Covering.**  Give each bit position a vector of ``radius + 1`` bits.  Table *v* (one per non-zero
vector) compares only positions whose vector is orthogonal to *v* modulo 2.  Two fingerprints that
differ in at most ``radius`` positions always have some *v* orthogonal to all of those, so they
collide in that table: no pair within the radius is missed, whatever the data.  With radius 3 that
takes 15 tables of 32 compared bits each.

**Large buckets.**  Fingerprints are made distinct first, so exact copies cost nothing.  A bucket
that still holds many is divided again by the same masks over the positions it has not compared,
which keeps the guarantee and bounds the bucket by the number of values the free bits can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.common import stored
from mixlens.llm.components import connected_components

BITS = 64
#: A bucket with more distinct fingerprints than this is divided again.
BUCKET_ROWS = 1024


def fingerprint(text: bytes, width: int = 3, seed: int = 42) -> int:
    """The SimHash of ``text``: lower-cased (A-Z) words, ``width``-word shingles, XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[width - 1:] if len(words) >= width else ends[-1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(last), 1 << 16):
        spans = zip(first[at:at + (1 << 16)].tolist(), last[at:at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(last), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id`` and ``fp`` (the fingerprint's 64 bits as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or b"", width) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
    return source.mapInArrow(run, f"id {source.schema[0].dataType.simpleString()}, fp long")


def covering_masks(radius: int, positions: list[int]) -> list[int]:
    """Masks over ``positions`` such that any ``radius`` of them are all left out by some mask."""
    vectors = 1 << (radius + 1)
    return [sum(1 << p for i, p in enumerate(positions) if (i % vectors & v).bit_count() % 2)
            for v in range(1, vectors)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_pairs(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join each group of ``values`` within ``radius`` bits: a spanning forest, not all pairs."""
    left = values
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            centre = reached.pop()
            near = np.bitwise_count((left ^ centre).view(np.uint64)) <= radius
            for other in left[near].tolist():
                yield int(centre), other
            reached.extend(left[near])
            left = left[~near]


def near_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints ``fp`` that join all within ``radius`` bits."""
    masks = covering_masks(radius, list(range(BITS)))
    table = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("k"))
                                for i, m in enumerate(masks)])).alias("x")
    keys = distinct.select("fp", table).select("fp", "x.t", "x.k")
    sizes = keys.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(sizes, ["t", "k"])
    light = shared.where(F.col("n") <= BUCKET_ROWS).select("t", F.lit(-1).alias("u"), "k", "fp")
    finer = F.lit(None)
    for i, mask in enumerate(masks):
        free = [p for p in range(BITS) if not mask >> p & 1]
        parts = [F.struct(F.lit(j).alias("u"), F.col("fp").bitwiseAND(F.lit(signed(m | mask))).alias("k"))
                 for j, m in enumerate(covering_masks(radius, free))]
        finer = F.when(F.col("t") == i, F.array(*parts)).otherwise(finer)
    heavy = (shared.where(F.col("n") > BUCKET_ROWS).select("t", "fp", F.explode(finer).alias("x"))
             .select("t", "x.u", "x.k", "fp"))
    buckets = (light.unionByName(heavy).groupBy("t", "u", "k").agg(F.collect_list("fp").alias("fps"))
               .where(F.size("fps") > 1).select("fps"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in batch.column(0):
                pairs = list(near_pairs(np.asarray(bucket.values, np.int64), radius))
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], ["a", "b"])

    return buckets.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, radius: int = 3) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and group (the smallest id in it).

    A text without words, or a null one, has fingerprint zero and is linked like any other.
    Repeated rows give repeated rows; a null id never names a group unless no other id is in it.
    """
    marked = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    labels = connected_components(near_links(distinct.select("fp"), radius))
    grouped = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "label", F.coalesce("label", "fp"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "label").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return marked.join(found, "fp").select(F.col("id").alias(id_col), digits, "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows with a null id are kept; of rows that repeat the chosen id, one stays.
    """
    groups = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, width, radius)
    chosen = groups.select(F.col("component_id").alias(id_col)).distinct()
    once = docs.join(chosen, id_col, "left_semi").dropDuplicates([id_col])
    return once.unionByName(docs.where(F.col(id_col).isNull()))
