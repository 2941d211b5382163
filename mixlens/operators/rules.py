"""Rule-based segments: threshold labels and their combination into one class.

Rules are data: a label holds when any of its columns is at or above that
column's threshold.  The thresholds travel as columns of the row (joined per
period), so labelling is a map-only projection of built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions.columns import nan_to_null


def high(value: str, threshold: str) -> Column:
    """``value >= threshold``; NULL or NaN values are never high."""
    v = nan_to_null(value)
    return F.coalesce(v >= F.col(threshold), F.lit(False))


def threshold_labels(df: DataFrame, rules: Sequence[tuple[str, Sequence[str]]],
                     threshold_of: dict[str, str], default: str, out: str = "labels") -> DataFrame:
    """Add ``out``: every label whose rule holds, in rule order, else ``[default]``.

    ``rules`` holds ``(label, columns)``; ``threshold_of`` maps a feature
    column to the column that carries its threshold.
    """
    parts = []
    for label, columns in rules:
        cond = F.lit(False)
        for c in columns:
            cond = cond | high(c, threshold_of[c])
        parts.append(F.when(cond, F.lit(label)))
    earned = F.array_compact(F.array(*parts))
    return df.withColumn(out, F.when(F.size(earned) > 0, earned).otherwise(F.array(F.lit(default))))


def collapse_labels(df: DataFrame, combos: Sequence[tuple[str, Sequence[Sequence[str]]]],
                    labels: str = "labels", out: str = "archetype") -> DataFrame:
    """Reduce a label list to one class: the first combination that holds, else the first label.

    ``combos`` holds ``(class, clauses)``: the class applies when every clause
    holds, a clause holding when the list contains any of its labels.
    """
    arr = F.col(labels)
    expr = F.element_at(arr, 1)
    for name, clauses in reversed(list(combos)):
        cond = F.lit(True)
        for clause in clauses:
            any_of = F.lit(False)
            for label in clause:
                any_of = any_of | F.array_contains(arr, F.lit(label))
            cond = cond & any_of
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return df.withColumn(out, expr)


def explode_labels(df: DataFrame, labels: str = "labels", out: str = "label",
                   position: str = "position") -> DataFrame:
    """One row per label with its 1-based place in the list."""
    return df.select(*[c for c in df.columns if c != labels],
                     F.posexplode_outer(labels).alias("_pos", out)).withColumn(
        position, (F.col("_pos") + 1).cast("int")).drop("_pos")
