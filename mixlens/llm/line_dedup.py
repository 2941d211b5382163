"""Removal of repeated runs of lines by distributed prefix doubling.

A run counts as repeated if it has a minimum number of lines, or is a single line with enough words: a
passage is often one long line, and a notice or a slogan is often one sentence.

The corpus is a sequence of line ids, document after document.  Doubling names the suffixes of that
sequence by their first 1, 2, 4, ... lines: the name for twice the length comes from a pair of names,
and a name is the first place where its lines stand, so equal names mean equal lines.  Suffixes with
one name are neighbours in the suffix array, with a longest common prefix of at least that many lines.
A class at the wanted length is therefore one interval of the array; all its members but the first
are later copies, and copies that overlap or touch join into maximal runs.

Only suffixes that are still shared go into the next round.  Everything is a grouped aggregation with
partial sums or an equi-join, so a line that stands in a third of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.llm.common import stored

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
#: Words from which on a line counts as a sentence.
SENTENCE_WORDS = 5
#: Letters that stand for one word where a script puts no blanks between words.
WORD_LETTERS = 5


def _line_ids(text: Column, long_words: int) -> Column:
    """128-bit ids of the lines of ``text`` and whether they hold ``long_words`` words; null without a word."""
    many = (f"^{BLANK}*+(?:{WORD}++{BLANK}++){{{long_words - 1}}}{WORD}"
            rf"|^(?:\P{{L}}*+\p{{L}}){{{WORD_LETTERS * long_words}}}")
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(line.rlike(WORD), F.struct(
        F.xxhash64(line).alias("h"), F.xxhash64(F.lit(1), line).alias("g"),
        ((F.length(line) >= 2 * long_words - 1) & line.rlike(many)).alias("long"))))


def _shared(suffixes: DataFrame, key: list[str], *more: Column) -> DataFrame:
    """The suffixes whose ``key`` stands in more than one place; ``name`` is the first of these places."""
    first = F.min(F.struct("doc", "seq")).alias("first")
    classes = suffixes.groupBy(*key).agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return suffixes.join(classes, key).select("doc", "seq", F.col("first").alias("name"), *more)


def repeated_lines(docs: DataFrame, min_lines: int = 2, long_words: int = 50) -> DataFrame:
    """Lines (``doc``, ``seq``) that belong to a later copy of a repeated run.

    A run has ``min_lines`` lines or more, or is one line of ``long_words`` words or more (or of
    ``WORD_LETTERS`` times as many letters).  ``SENTENCE_WORDS`` makes every sentence line a run.

    ``docs`` has ``doc``, an orderable key, and ``body``.  ``seq`` counts the lines that hold a word;
    runs do not cross documents, and lines without a word are neither compared nor counted.
    """
    worded = F.filter(_line_ids(F.col("body"), long_words), lambda x: x.isNotNull())
    lines = docs.select("doc", F.posexplode(worded).alias("seq", "id"))
    single = stored(_shared(lines, ["id"], F.col("id.long").alias("long")), "suffixes")
    suffixes, length = single, 1
    while length < min_lines:
        step = min(length, min_lines - length)
        after = suffixes.select("doc", (F.col("seq") - step).alias("seq"), F.col("name").alias("next"))
        pairs = suffixes.join(after, ["doc", "seq"])
        suffixes, length = stored(_shared(pairs, ["name", "next"]), "suffixes"), length + step
    later = F.struct("doc", "seq") != F.col("name")
    copies, passages = suffixes.where(later), single.where(F.col("long") & later)
    covered = F.explode(F.sequence("seq", F.col("seq") + (min_lines - 1))).alias("seq")
    return copies.select("doc", covered).unionByName(passages.select("doc", "seq")).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_lines: int = 2, long_words: int = 50) -> DataFrame:
    """``docs`` without later copies of repeated line runs, plus ``lines_removed``.

    The first copy in order of id stays.  A null text stays null.  Rows that repeat id and text count
    as one document and share its outcome; a null id orders first.  Lines without a word stay where
    they are.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    bodies = docs.where(F.col(text_col).isNotNull()).select(key.alias("doc"), F.col(text_col).alias("body"))
    removed = (repeated_lines(bodies.dropDuplicates(["doc"]), min_lines, long_words).groupBy("doc")
               .agg(F.sort_array(F.collect_set("seq")).alias("gone")))
    whole = docs.select(key.alias("doc"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = whole.join(removed, "doc", "left")
    text = F.col("row").getField(text_col)
    shorter = F.when(F.col("gone").isNull(), text).otherwise(_without(text, F.col("gone")))
    return joined.select(*[(shorter if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns],
                         F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def _with(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with ``value`` computed once although ``build`` uses it in lambdas."""
    return F.element_at(F.transform(F.array(value), build), 1)


def _without(text: Column, gone: Column) -> Column:
    """``text`` without its worded lines number ``gone`` (ascending): the slices between them, joined."""
    def cut(lines: Column) -> Column:
        worded = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(WORD))
        places = _with(worded, lambda at: F.transform(gone, lambda seq: F.get(at, seq)))
        return _with(F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines))), lambda ends: F.flatten(F.transform(
            F.sequence(F.lit(0), F.size(ends) - 2),
            lambda k: F.slice(lines, F.get(ends, k) + 2, F.get(ends, k + 1) - F.get(ends, k) - 1))))

    return F.array_join(_with(F.split(text, "\n", -1), cut), "\n")
