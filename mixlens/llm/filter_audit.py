"""How corpus filters act on each other: what each removes, repeats or alone would catch, in every order.

Five filters judge a text: too few words, too few distinct words, too many capitals, any symbol, and a
copy of an earlier text.  The first four need counts that one pass of a table-driven transducer gives:
for the state (between words or in one) and the next byte, a table tells what to count.  The state
behind a byte depends on that byte alone, so a pass over many texts is two table lookups for all their
bytes together.  Each word span that the pass finds goes into a hash table, which compares the words
themselves where hashes agree, so the number of distinct words is exact.

The order of the filters does not change which ones a document fails.  Documents are therefore reduced
to counts per set of failed filters, and all orders are worked out from those few rows.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.common import stored

BLANKS = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: What the transducer may report for a byte.
WORD_START, WORD_END, CAPITAL, SYMBOL, CODE_POINT = (1 << i for i in range(5))
#: Short, repetitive, shouting, with symbols, copy of an earlier text.
FILTERS = "ABCDE"
#: Bytes that one pass takes together.
PASS_BYTES = 4_000_000


@dataclass(frozen=True)
class AuditRules:
    """Thresholds of the filters; the last two always look for any symbol and any earlier copy."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10


def transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state behind each byte (256 = in a word, 0 = not), and the report for each state and byte."""
    after = np.full(256, 256, np.uint16)
    after[list(BLANKS)] = 0
    report = np.zeros((2, 256), np.uint8)
    report[0, after > 0] |= WORD_START
    report[1, after == 0] |= WORD_END
    report[:, list(CAPITALS)] |= CAPITAL
    report[:, list(SYMBOLS)] |= SYMBOL
    report[:, [b for b in range(256) if b >> 6 != 0b10]] |= CODE_POINT
    return after, report.ravel()


AFTER, REPORT = transducer()
MEASURES = ("n_words", "n_distinct", "n_capitals", "n_symbols", "n_chars")


def measure(texts: list[bytes]) -> list[np.ndarray]:
    """Words, distinct words, capitals, symbols and code points of each text, in one pass over all."""
    joined = b" ".join([*texts, b""])  # the blank behind a text ends its last word
    data = np.frombuffer(joined, np.uint8)
    state = np.zeros(len(data), np.uint16)
    state[1:] = AFTER[data[:-1]]
    found = REPORT[state + data]
    starts, ends = np.flatnonzero(found & WORD_START), np.flatnonzero(found & WORD_END)
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    firsts = np.concatenate(([0], stops[:-1]))
    capitals, symbols, chars = (np.add.reduceat((found & bit) > 0, firsts, dtype=np.int64)
                                for bit in (CAPITAL, SYMBOL, CODE_POINT))
    bounds = np.searchsorted(starts, np.concatenate(([0], stops)))
    spans = list(map(slice, starts.tolist(), ends.tolist()))
    distinct = [len(set(map(joined.__getitem__, spans[a:b]))) for a, b in itertools.pairwise(bounds.tolist())]
    return [np.diff(bounds), np.array(distinct, np.int64), capitals, symbols, chars - 1]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """``id``, ``part``, the measures and a 128-bit ``digest`` of every text; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = batch.column(2).to_pylist(), 0, 0
            for stop, text in enumerate(texts, 1):
                size += len(text)
                if size >= PASS_BYTES or stop == len(texts):
                    part = texts[start:stop]
                    digests = [hashlib.blake2b(t, digest_size=16).digest() for t in part]
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(i).slice(start, stop - start) for i in range(2)),
                         *map(pa.array, measure(part)), pa.array(digests, pa.binary())],
                        ["id", "part", *MEASURES, "digest"])
                    start, size = stop, 0

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, part string, {', '.join(f'{m} long' for m in MEASURES)}, digest binary")


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
                   rules: AuditRules = AuditRules()) -> DataFrame:
    """``id``, ``part`` and ``failed``, the letters of the filters that each document fails.

    The last filter looks at the whole table: a text is a copy if a smaller id has the same one.  A null
    id is never smaller, and its text is a copy if any other id has it.  Rows that repeat an id share
    its place.
    """
    fails = (F.col("n_words") < rules.min_words,
             100 * F.col("n_distinct") < rules.min_distinct_percent * F.col("n_words"),
             100 * F.col("n_capitals") > rules.max_capital_percent * F.col("n_chars"),
             F.col("n_symbols") > 0)
    own = F.concat(*[F.when(rule, letter).otherwise("") for letter, rule in zip(FILTERS, fails)])
    marked = stored(measure_texts(docs, id_col, text_col, part_col).select("id", "part", "digest", own.alias("own")),
                    "measured-texts")
    # Only the first of each group is joined back, by digest and id, so a large group of copies is spread.
    first = marked.groupBy("digest").agg(F.min("id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    joined = marked.join(first, (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("first_id")), "left")
    copy = F.when(F.col("first_digest").isNull(), FILTERS[4]).otherwise("")
    return joined.select("id", "part", F.concat("own", copy).alias("failed"))


def interaction_report(failed: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per part, filter order and step, with what the step's filter did there.

    ``kept``: documents left after the step.  ``removed``: those it removed.  ``redundant``: those that
    fail it but were gone already.  ``unique_fails``: those that fail nothing else.  ``good_lost`` and
    ``toxic_lost``: removed ones whose label says quality or toxic 1 (in any row, if labels repeat an
    id).  ``shapley``: what the filter removes, summed over all orders: a document that fails *n* filters
    meets each of them first in one *n*-th of the orders.  An empty table has no parts and no rows.
    """
    told = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    tally = failed.join(told, "id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    orders = " ".join(map("".join, itertools.permutations(FILTERS)))
    steps = tally.withColumn("filter_order", F.explode(F.split(F.lit(orders), " "))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own = F.expr("substring(filter_order, step, 1)")
    alone = F.col("failed") == own
    fails, gone = F.contains("failed", own), F.expr("translate(failed, left(filter_order, step - 1), '') != failed")
    share = F.expr(f"n * {math.factorial(len(FILTERS))} div length(failed)")

    def total(value: str | F.Column, condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"), total("n", alone).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
        total(share, fails).alias("shapley"))
