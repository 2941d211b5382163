"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
that reply is trained on.  A conversation is formatted once, with the offsets of its replies; each
example is then cut from it whole, as ``context`` and ``target``.  Examples of one conversation repeat its
beginning, so they are made row by row where they are used, and only the replies are gathered again.

The template is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Inside roles and texts a zero-width space
goes between ``<`` and ``|`` (one more if there are some already), so a text cannot open or close a
turn, and ``unescape`` restores it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
GUARD = "\u200b"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: Column) -> Column:
    """``text`` with every ``<|`` broken up, reversibly."""
    return F.regexp_replace(text, f"<({GUARD}*)\\|", f"<$1{GUARD}|")


def unescape(text: str) -> str:
    return re.sub(f"<({GUARD}*){GUARD}\\|", r"<\1|", text)


def format_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` and ``targets``, the span of each assistant reply.

    A conversation is one training record and is put together in one place.  Null roles and texts
    count as empty; a newline in a role becomes a blank.  Turns are ordered by number, then role and
    text, so ties and repeated rows have one order.  A conversation without an assistant turn has no
    targets.
    """
    clean_role = F.translate(F.coalesce(F.col(role), F.lit("")), "\n", " ")
    rows = turns.select(F.col(conv).alias("conv"), F.struct(
        F.col(turn).alias("turn"), escape(clean_role).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text")).alias("row"))
    whole = rows.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    piece = lambda r: F.concat(F.lit(START), r["role"], F.lit("\n"), r["text"], F.lit(END))
    spans = F.aggregate("rows", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
        "array<struct<start:long,stop:long>>").alias("spans")), lambda done, r: F.struct(
            (done["at"] + F.length(piece(r))).alias("at"),
            F.when(r["role"] == "assistant", F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(r["role"]) + len(START) + 1).alias("start"),
                (done["at"] + F.length(piece(r)) - len(END)).alias("stop"))))).otherwise(
                    done["spans"]).alias("spans")))
    return whole.select(F.col("conv").alias(conv), F.array_join(F.transform("rows", piece), "").alias("formatted"),
                        spans["spans"].alias("targets"))


def expand_examples(formatted: DataFrame, conv: str = "conv_id") -> DataFrame:
    """One row per assistant turn: ``example`` (its number), ``start``, ``context`` and ``target``.

    The context is all of the conversation before the reply, ``start`` characters long; only ``target``,
    which follows it there, is trained on.
    """
    return formatted.select(conv, "formatted", F.posexplode("targets").alias("example", "span")).select(
        conv, "example", "span.start", F.expr("substring(formatted, 1, int(span.start))").alias("context"),
        F.expr("substring(formatted, int(span.start) + 1, int(span.stop - span.start))").alias("target"))


def example_texts(formatted: DataFrame, conv: str = "conv_id") -> DataFrame:
    """The texts of the examples: ``context`` and ``target`` of each."""
    return expand_examples(formatted, conv).select(conv, "example", "context", "target")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation holds."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame, examples: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Checksums read back from formatted conversations and their examples, to compare with the source.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_sha256`` the targets of
    all examples in order, unescaped.  ``n_examples`` and ``example_chars`` count the examples and their
    characters, contexts included; ``examples_sha256`` covers the hex SHA-256 of each example's context and
    target in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, examples in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns, examples = read_turns(text), examples or []
                trained = "".join(unescape(x["target"]) for x in examples)
                whole = "".join(x["digest"] for x in examples)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                out.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(trained),
                            hashlib.sha256(trained.encode()).hexdigest(), len(text), len(examples),
                            sum(x["chars"] for x in examples), hashlib.sha256(whole.encode()).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*out))], names)

    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
             "n_examples", "example_chars", "examples_sha256"]
    kind = formatted.select(conv).schema[0].dataType.simpleString()
    example = F.concat("context", "target")
    # Contexts are read where they are made; a digest of each goes on with its reply.
    told = examples.select(F.col(conv).alias("conv"), F.struct(
        "example", "target", F.length(example).cast("long").alias("chars"), F.sha2(example, 256).alias("digest")).alias("row"))
    targets = told.groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("examples"))
    whole = formatted.select(F.col(conv).alias("conv"), "formatted")
    joined = whole.join(targets, whole["conv"].eqNullSafe(targets["conv"]), "left")
    return joined.select(whole["conv"], "formatted", "examples").mapInArrow(
        run, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, n_examples long, example_chars long, examples_sha256 string").withColumnRenamed("conv", conv)
