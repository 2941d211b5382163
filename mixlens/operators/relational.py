"""Relational operators: suffixing, family joins, top-N, pivots, lookups, ranks.

Each is a plain DataFrame composition.  Notes on their physical plans:

* ``top_n_per_group`` is ``row_number() <= n`` over a window, which Spark
  plans as a ``WindowGroupLimit`` before the shuffle, so a hot group (one team
  holding a third of the rows) ships only its top ``n`` per map partition.
* ``pivot_sum`` takes the category domain explicitly, which turns the pivot
  into one hash aggregation of conditional sums with map-side partials.
* ``lookup`` leaves the broadcast decision to the planner's size check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def suffix_columns(df: DataFrame, suffix: str, keep: Iterable[str]) -> DataFrame:
    """Suffix every column not in ``keep`` with ``_<suffix>``."""
    keep = set(keep)
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(f"{c}_{suffix}") for c in df.columns])


def join_families(frames: Sequence[DataFrame], keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Fold of equi-joins of measure families on ``keys``."""
    out = frames[0]
    for other in frames[1:]:
        out = out.join(other, list(keys), how)
    return out


def top_n_per_group(df: DataFrame, group: Sequence[str], by: str, n: int,
                    tiebreak: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """The ``n`` rows with the greatest ``by`` per ``group``; ties go to the lower ``tiebreak``."""
    w = Window.partitionBy(*group).orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc() for c in tiebreak])
    name = position or "_position"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if position else ranked.drop(name)


def pivot_sum(df: DataFrame, group: Sequence[str], category: str, value: str | Column,
              domain: Sequence[str], names: Sequence[str] | None = None,
              fill: float | None = 0.0, agg: str = "sum") -> DataFrame:
    """One row per ``group``, one column per value of ``domain`` holding the aggregated ``value``.

    Columns exist for every domain value even if no row has it.  With
    ``fill`` set, empty cells hold ``fill``.
    """
    names = list(names) if names is not None else list(domain)
    value_col = F.col(value) if isinstance(value, str) else value
    fn = {"sum": F.sum, "max": F.max, "first": F.first}[agg]
    cells = []
    for label, name in zip(domain, names):
        cell = fn(F.when(F.col(category) == F.lit(label), value_col))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        cells.append(cell.alias(name))
    return df.groupBy(*group).agg(*cells)


def unpivot_long(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                 name: str = "feature", value: str = "value") -> DataFrame:
    """Wide columns to ``(ids..., name, value)`` rows, in column order."""
    return df.unpivot(list(ids), list(columns), name, value)


def exposure_long(df: DataFrame, group: Sequence[str], segment: str, value: str | Column,
                  domain: Sequence[str], out: str = "minutes") -> DataFrame:
    """Every (group, segment) cell of the domain with the summed value, zeros included."""
    names = [f"_c{i}" for i in range(len(domain))]
    wide = pivot_sum(df, group, segment, value, domain, names)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(label).alias(segment), F.col(n).alias(out)) for label, n in zip(domain, names)
    ]))
    return wide.select(*group, stacked)


def lookup(df: DataFrame, dim: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Left join a dimension on ``key``; an unknown key gives NULL.

    No hint is given: the planner broadcasts the dimension when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
    execution re-checks it at run time) and shuffles both sides otherwise.
    """
    small = dim.select(key, F.col(value).alias(alias or value))
    return df.join(small, key, "left")


def first_per_key(df: DataFrame, key: Sequence[str], value: str, order: Sequence[str],
                  out: str | None = None) -> DataFrame:
    """Per ``key``, ``value`` from the row least in ``order`` (then least ``value``)."""
    packed = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return df.groupBy(*key).agg(F.min(packed)["_v"].alias(out or value))


def rank_min(df: DataFrame, specs: Sequence[tuple[str, bool, str]], by: Sequence[str] = (),
             ranges: int = 1024) -> DataFrame:
    """Competition ranks (1, 2, 2, 4) per ``by``; a NULL value gets a NULL rank and takes no place.

    ``specs`` holds ``(column, descending, output)``; columns are numeric and compared as doubles, NaN
    being the largest.  Rows are counted per distinct value, and the counts added up within ``ranges``
    equal parts of each group's span of values and over those parts, so no task sorts a whole group.
    """
    group = F.struct(F.lit(0), *by)
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("spec"), F.col(column).cast("double").alias("value"))
                                for i, (column, _, _) in enumerate(specs)]))
    counts = (df.select(group.alias("group"), cells.alias("cell")).where("cell.value is not null")
              .groupBy("group", "cell.spec", "cell.value").agg(F.count(F.lit(1)).alias("n")))
    key, low, high = ["group", "spec"], F.col("low"), F.col("high")
    ends = counts.groupBy(*key).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    part = F.when(high > low, F.floor((F.col("value") - low) / (high - low) * ranges)).otherwise(0)
    parted = counts.join(ends, key).withColumn("part", part)
    whole = Window.partitionBy(*key)
    sums = parted.groupBy(*key, "part").agg(F.sum("n").alias("size")).select(
        *key, "part", (F.sum("size").over(whole.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(whole).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*key, "part").orderBy("value"))
    ranks = parted.join(sums, [*key, "part"]).select(*key, "value", "n", "total", upto.alias("upto"))
    out = df
    for i, (column, descending, name) in enumerate(specs):
        rank = F.col("total") - F.col("upto") + 1 if descending else F.col("upto") - F.col("n") + 1
        found = ranks.where(F.col("spec") == i).select(
            F.col("group").alias("_group"), F.col("value").alias("_value"), rank.cast("bigint").alias(name))
        same = (group == F.col("_group")) & (F.col(column).cast("double") == F.col("_value"))
        out = out.join(found, same, "left").drop("_group", "_value")
    return out


def preview(df: DataFrame, n: int, group: Sequence[str], by: str, tiebreak: Sequence[str] = (),
            position: str = "position") -> DataFrame:
    """First ``n`` rows per group by ``by`` descending, with their position."""
    return top_n_per_group(df, group, by, n, tiebreak, position=position)


def union_slices(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames whose columns differ, matched by name."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def key_universe(frames: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Distinct keys over all frames."""
    return union_slices([f.select(*key) for f in frames]).distinct()


def ordered_position(df: DataFrame, value: str, by: Sequence[str] = (), tiebreak: Sequence[str] = (),
                     descending: bool = True, out: str = "position") -> DataFrame:
    """1-based position by ``value`` (NULLs last) within ``by``, ties by ``tiebreak``."""
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order, *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Align one source's column names with another's."""
    return df.withColumnsRenamed(mapping)


def attach_outcome(features: DataFrame, outcomes: DataFrame, key: Sequence[str], how: str = "left") -> DataFrame:
    """Add group outcomes to feature rows: ``left`` keeps every feature row, ``inner`` drops unmatched ones."""
    return features.join(outcomes, list(key), how)


def best_by_score(df: DataFrame, score: str, order: Sequence[str] = (), n: int = 1) -> DataFrame:
    """The ``n`` candidates with the highest score (NULLs last); ties go to the first in ``order``."""
    return df.orderBy(F.col(score).desc_nulls_last(), *[F.col(c).asc() for c in order]).limit(n)
