"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails when it reads as navigation, as boilerplate, as symbol noise or shouting, or when it is
longer than a heading and holds no sentence mark.  A document is rejected when too large a share of
its characters stood on failing lines, or when it fails the base rules (too few words, or too many
words inside repeated eight-word windows).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
SEPARATORS = b"|<>"
SENTENCE_MARKS = (b".", b"!", b"?", b":", b";", "…".encode(), "。".encode(), "؟".encode(), "।".encode())
#: Phrases that mark a line as page furniture, in lower case.
BOILERPLATE = tuple(p.encode() for p in (
    "all rights reserved", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
    "sign up for our newsletter", "terms of use", "terms of service", "we use cookies"))


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the cleaning rules."""

    min_words: int = 20
    max_repeat_percent: int = 30
    heading_words: int = 8
    max_symbols_per_word: float = 0.3
    max_separators_per_word: float = 0.2
    max_upper_share: float = 0.7
    max_lost_share: float = 0.5


def repeated_window_words(words: list[bytes], width: int = 8) -> int:
    """How many words stand in a ``width``-word window that the text holds at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for j in range(width):
        window = (window ^ (window >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[j:j + n]
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[width:width + n] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def line_fails(line: bytes, rules: LineRules) -> bool:
    """True when a non-blank line should go."""
    n = len(line.split())
    if len(line) - len(line.translate(None, SEPARATORS)) > max(1, n * rules.max_separators_per_word):
        return True
    if len(line) - len(line.translate(None, SYMBOLS)) > max(2, n * rules.max_symbols_per_word):
        return True
    if n > rules.heading_words and not any(mark in line for mark in SENTENCE_MARKS):
        return True
    text = line.decode("utf-8", "replace")
    letters = len(text) - n
    if n >= 3 and sum(map(str.isupper, text)) > letters * rules.max_upper_share:
        return True
    low = text.lower().encode()
    return any(phrase in low for phrase in BOILERPLATE)


def judge(text: bytes, rules: LineRules) -> tuple:
    """Base measures, verdict and cleaned text of one document."""
    words = text.split()
    joined = b"".join(words)
    seen: set[bytes] = set()
    kept, duplicates, lost = [], 0, 0
    for line in text.split(b"\n"):
        if line.strip():
            duplicates += line in seen
            seen.add(line)
            if line_fails(line, rules):
                lost += len(line)
                continue
        kept.append(line)
    repeats = repeated_window_words(words)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    share = lost / len(text) if text else 0.0
    return (len(words), len(joined.decode("utf-8", "replace")), len(joined) - len(joined.translate(None, SYMBOLS)),
            duplicates, repeats, failed, not failed and share <= rules.max_lost_share, share,
            b"\n".join(kept).decode("utf-8", "replace"))


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, lost_share double")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: LineRules = LineRules(), with_text: bool = True) -> DataFrame:
    """One row per document: its measures, whether it is kept and, ``with_text``, its cleaned text.

    A null text counts as empty, and an empty text fails the base rules.  Repeated rows give
    repeated rows; other columns of ``docs`` are ignored.
    """
    names = [c.split()[0] for c in MEASURES.split(", ")] + ["cleaned_text"] * with_text
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows = [judge(t or b"", rules) for t in part.column(1).to_pylist()]
                columns = list(zip(*rows))[:len(names)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], ["id", *names])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("body"))
    out = source.mapInArrow(run, f"id {kind}, {MEASURES}" + ", cleaned_text string" * with_text)
    return out.withColumnRenamed("id", id_col)
