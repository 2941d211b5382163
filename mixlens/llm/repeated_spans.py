"""Removal of long repeated byte strings by prefix-free parsing.

Every text is cut into overlapping phrases at trigger positions.  A trigger is the place with the
smallest rolling hash in a window of ``length`` bytes, so where it falls depends on the window's
content alone, and every window lies whole in exactly one phrase: that of its trigger.  Highly
repetitive text becomes a small dictionary of distinct phrases and a parse that refers to it.

A window then stands twice in the corpus in one of two ways only:

* its phrase stands twice in the parse, or
* it is a prefix of two suffixes of the dictionary.  Such phrases share their trigger's text, so only
  the suffixes of phrases that share one have to be brought into order, cut to ``length`` bytes.  Equal
  neighbours in that order are repeats.

Since no window reaches over a phrase, the order of the parse's own suffixes is not needed.  Counts
are grouped aggregations with partial sums, so a passage in a third of all documents is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.common import stored

#: Bytes that the rolling hash covers at a trigger.
TRIGGER_WIDTH = 64
#: Bytes looked at together; longer texts are read in overlapping pieces.
PIECE_BITS = 20
BASE = 0x100000001B3


def _powers(base: int) -> np.ndarray:
    factors = np.full((1 << PIECE_BITS) + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


@cache
def power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, built where hashing runs."""
    return _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` bytes."""
    powers, inverses = power_tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    total = (sums[width:] - sums[:-width]) * inverses[:len(data) - width + 1]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def pieces(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Parts of ``text`` and where they start; every ``length``-byte string is whole in just one."""
    size = 1 << PIECE_BITS
    for at in range(0, len(text) - length + 1, size - length + 1):
        yield at, text[at:at + size]


def phrases(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows and trigger hash of the phrases of ``text``."""
    for at, part in pieces(text, length):
        hashes = rolling_hashes(np.frombuffer(part, np.uint8), TRIGGER_WIDTH)
        place = np.uint64((1 << PIECE_BITS) - 1)
        least, width = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
        wanted = length - TRIGGER_WIDTH + 1
        while width * 2 <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < wanted:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        triggers = (least & place).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], np.diff(triggers) != 0)))
        yield starts + at, np.diff(np.append(starts, len(triggers))), hashes[triggers[starts]].view(np.int64)


#: Most dictionary phrases of one trigger that are ordered together in a task.  The windows of larger
#: groups are counted one by one across the cluster instead.  A group takes about 600 bytes a phrase.
GROUP_PHRASES = 50_000


def _parse(docs: DataFrame, length: int) -> DataFrame:
    """The parse: one row per phrase with its document, first window, windows, trigger and content hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(1).to_pylist()):
                for starts, counts, triggers in phrases(text, length):
                    hashes = np.fromiter((xxhash.xxh3_64_intdigest(text[a:a + n + length - 1]) for a, n in
                                          zip(starts.tolist(), counts.tolist())), np.uint64, len(starts))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.full(len(starts), i))), pa.array(starts), pa.array(counts),
                         pa.array(triggers), pa.array(hashes.view(np.int64))], ["doc", "start", "n", "t", "u"])

    kind = docs.select("doc").schema[0].dataType.simpleString()
    return docs.select("doc", "body").mapInArrow(run, f"doc {kind}, start long, n long, t long, u long")


def _phrase_texts(entries: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The dictionary's phrases with their text, each cut out of one document that holds it."""
    wanted = entries.groupBy("first.doc").agg(F.collect_list(F.struct("first.start", "first.n", "t", "u", "large")).alias("cuts"))
    cut = F.explode("cuts").alias("x")
    return docs.join(wanted, "doc").select("body", cut).select(
        "x.t", "x.u", "x.large", F.expr(f"substring(body, int(x.start) + 1, int(x.n) + {length - 1})").alias("phrase"))


def _repeated_windows(groups: DataFrame, length: int) -> DataFrame:
    """Windows (``t``, ``u``, ``at``) that two phrases of a group hold: equal neighbours among its sorted suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trigger, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hashes = [rolling_hashes(np.frombuffer(m["phrase"], np.uint8), length) for m in members]
                joined = np.concatenate(hashes)
                order = np.argsort(joined, kind="stable")
                equal = joined[order][1:] == joined[order][:-1]
                found = np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))
                sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
                owner = np.repeat(np.arange(len(hashes)), sizes)[found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), trigger)), pa.array(np.array([m["u"] for m in members])[owner]),
                     pa.array(found - (np.cumsum(sizes) - sizes)[owner])], ["t", "u", "at"])

    return groups.mapInArrow(run, "t long, u long, at long")


def _all_windows(texts: DataFrame, length: int) -> DataFrame:
    """Every window of the phrases: ``t``, ``u``, ``at`` and its hash ``w``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t, u, phrase in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found = rolling_hashes(np.frombuffer(phrase, np.uint8), length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), t)), pa.array(np.full(len(found), u)),
                                                  pa.array(np.arange(len(found))), pa.array(found)], ["t", "u", "at", "w"])

    return texts.select("t", "u", "phrase").mapInArrow(run, "t long, u long, at long, w long")


def _join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """``rows`` with the columns of their group, of which ``c`` tells the number of rows.

    Fewer than 1000 groups can hold over a thousandth of all rows each.  These are broadcast, so that no
    task gets all rows of one; only the others are joined by a shuffle.
    """
    hot = stored(groups.where(F.col("c") > total // 1000 + 1), "hot-groups")
    rest = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot), keys).unionByName(
        rest.join(groups.where(F.col("c") <= total // 1000 + 1), keys)).drop("c")


def repeated_spans(docs: DataFrame, length: int, group_phrases: int = GROUP_PHRASES) -> DataFrame:
    """Byte ranges of ``docs`` (``doc``, ``body``) covered by strings of ``length`` that stand twice or more.

    One row per document that has any: ``spans``, an array of (start, stop) that may overlap.
    """
    parse = stored(_parse(docs, length), "parse")
    shared = parse.groupBy("t").agg(F.count(F.lit(1)).alias("c"), F.min("u").alias("low"), F.max("u").alias("high"))
    joined = stored(_join_groups(parse, shared.where("c > 1"), ["t"], parse.count()), "shared-phrases")
    span = F.struct("start", (F.col("start") + F.col("n") + (length - 1)).alias("stop"))
    uniform = joined.where("low = high").select("doc", span.alias("span"))

    entries = joined.where("low != high").groupBy("t", "u").agg(
        F.count(F.lit(1)).alias("c"), F.min(F.struct("doc", "start", "n")).alias("first"))
    entries = stored(entries, "dictionary")
    large = entries.groupBy("t").agg((F.count(F.lit(1)) > group_phrases).alias("large"))
    mixed = joined.where("low != high")
    twice = _join_groups(mixed, entries.where("c > 1").select("t", "u", "c"), ["t", "u"], joined.count()).select("doc", span.alias("span"))

    texts = stored(_phrase_texts(entries.join(large, "t"), docs.dropDuplicates(["doc"]), length), "phrases")
    groups = texts.where("not large").groupBy("t").agg(F.collect_list(F.struct("u", "phrase")).alias("members"))
    windows = _all_windows(texts.where("large"), length)
    repeats = windows.groupBy("t", "w").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("t", "w")
    found = _repeated_windows(groups, length).unionByName(windows.join(repeats, ["t", "w"]).select("t", "u", "at"))
    start = F.col("first.start") + F.col("at")
    once = (entries.where("c = 1").join(found, ["t", "u"])
            .select("first.doc", F.struct(start.alias("start"), (start + length).alias("stop")).alias("span")))
    return uniform.unionByName(twice).unionByName(once).groupBy("doc").agg(F.collect_list("span").alias("spans"))


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Every document without the bytes covered by a ``length``-byte string that starts anywhere else too.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes.  A null text counts as empty.  Strings do not reach over documents.  A repeated
    row is a document of its own, so both copies lose what they share.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    whole = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(body).alias("hash")).alias("doc"), body.alias("body"))
    spans = repeated_spans(whole.where(F.octet_length("body") >= length), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(text, found) for text, found in zip(batch.column(1).to_pylist(), batch.column(2))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names)

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    joined = whole.join(spans, "doc", "left").select("doc.id", "body", "spans")
    return joined.mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed(
        "id", id_col)


def _cut(text: bytes, spans: pa.ListScalar) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, maximal removed runs and the rest of ``text``."""
    if not spans.is_valid:
        return len(text), 0, 0, text
    starts, stops = (np.asarray(spans.values.field(i)) for i in range(2))
    change = np.bincount(starts, minlength=len(text) + 1) - np.bincount(stops, minlength=len(text) + 1)
    gone = np.cumsum(change)[:-1] > 0
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[0])
    return len(text), int(gone.sum()), int(runs), np.frombuffer(text, np.uint8)[~gone].tobytes()
