"""Profiles of feature tables: quantiles, correlations, box plots, histograms, densities.

Each profile is one or two aggregations whose result is model-sized (one row
per feature, per pair of features or per bin).  Wide inputs are summarised in
a single ``agg`` with one expression per statistic, then turned into long
rows with ``inline``, so the scan happens once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.polynomial.hermite_e import hermeval
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlens.functions.columns import nan_to_null, zero_fill
from mixlens.operators.moments import correlation_from_cov, covariance_from_gram, gram


def _stack(pairs: Sequence[tuple[str, dict[str, Column]]], label: str = "feature") -> Column:
    """``inline`` of one struct per entry: ``(label, fields...)``."""
    return F.inline(F.array(*[
        F.struct(F.lit(name).alias(label), *[expr.alias(k) for k, expr in fields.items()])
        for name, fields in pairs
    ]))


def quantile_thresholds(df: DataFrame, cols: Sequence[str], q: float = 0.75,
                        by: Sequence[str] = ()) -> DataFrame:
    """Exact ``q`` quantile of each column per ``by`` group, NULL and NaN skipped.

    Linear interpolation between order statistics at position ``q * (n - 1)``.
    Output: ``by..., feature, threshold, n``; ``threshold`` is NULL when the
    column has no value.
    """
    return exact_quantiles(df, cols, [q], by).select(*by, "feature", "threshold", "n")


def approx_quantile_thresholds(df: DataFrame, cols: Sequence[str], q: float = 0.75,
                               by: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Approximate ``q`` quantile per column and group with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size sketch per group and column, so
    the memory of a reducer does not grow with the group; the rank of the
    returned value is within ``n / accuracy`` of ``q * n``.
    """
    aggs = []
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.percentile_approx(v, q, accuracy).alias(f"_q_{c}"), F.count(v).alias(f"_n_{c}")]
    wide = df.groupBy(*by).agg(*aggs)
    return wide.select(*by, _stack([(c, {"threshold": F.col(f"_q_{c}").cast("double"),
                                         "n": F.col(f"_n_{c}").cast("bigint")}) for c in cols]))


def quantile_columns(df: DataFrame, cols: Sequence[str], q: float = 0.75,
                     by: Sequence[str] = (), prefix: str = "_t_") -> DataFrame:
    """The thresholds of :func:`quantile_thresholds` as one row per group, one column each."""
    long = quantile_thresholds(df, cols, q, by)
    return long.groupBy(*by).agg(*[F.max(F.when(F.col("feature") == c, F.col("threshold"))).alias(f"{prefix}{c}")
                                   for c in cols])


def _pair_corr(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation on pairwise-complete rows; NULL for a constant side or < 2 rows."""
    sxy = F.regr_sxy(a, b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def _self_corr(a: str | Column) -> Column:
    return F.when(F.regr_sxx(a, a) > 0, F.lit(1.0))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, corr)`` for every ordered pair, diagonal included, over complete rows.

    One Gram pass gives the covariance matrix; NULL for a constant column.
    """
    cols = list(cols)
    complete = df.where(F.lit(True) if not cols else
                        F.expr(" AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(`{c}`)" for c in cols)))
    n, sums, cross = gram(complete, cols)
    _, cov = covariance_from_gram(n, sums, cross)
    corr = correlation_from_cov(cov) if n > 1 else np.full((len(cols), len(cols)), np.nan)
    rows = [(a, b, None if np.isnan(corr[i, j]) else float(corr[i, j]))
            for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def target_correlation(df: DataFrame, cols: Sequence[str], target: str,
                       by: Sequence[str] = (), include_target: bool = True) -> DataFrame:
    """Each column's correlation with ``target`` per group (``by..., feature, corr``)."""
    fields = [(c, {"corr": _pair_corr(c, target)}) for c in cols]
    if include_target:
        fields.append((target, {"corr": _self_corr(target)}))
    aggs = [expr["corr"].alias(f"_c{i}") for i, (_, expr) in enumerate(fields)]
    wide = df.groupBy(*by).agg(*aggs)
    return wide.select(*by, _stack([(name, {"corr": F.col(f"_c{i}").cast("double")})
                                    for i, (name, _) in enumerate(fields)]))


def redundancy_scores(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean absolute correlation of each zero-filled column with all columns, itself included.

    A constant column's correlations count as 0.
    """
    filled = df.select(*[zero_fill(c).alias(c) for c in cols])
    corr = correlation_matrix(filled, cols)
    return corr.groupBy(F.col("col_a").alias("feature")).agg(
        F.avg(F.coalesce(F.abs("corr"), F.lit(0.0))).alias("score"))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count per column."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), nan_to_null(c).alias("value")) for c in cols
    ]))).where(F.col("value").isNotNull())
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    quart = qs.groupBy("feature").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("threshold"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("threshold"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("threshold"))).alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
     .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per feature: a broadcast of a model-sized table on an equi-join key.
    fenced = long.join(F.broadcast(quart), "feature")
    return fenced.groupBy("feature", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).cast("bigint").alias("outliers"),
    )


def histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """Equal-width bins from the least to the greatest value; the last bin is closed.

    Bin edges are ``lo + i * (hi - lo) / bins``; a value belongs to the last
    edge at or below it.  With all values equal, bin 1 holds them all.
    Every bin 1..bins appears, empty bins with count 0.
    """
    v = F.col(col)
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if bounds is None or bounds["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / bins
    edges = [lo + i * width for i in range(1, bins)]
    if hi > lo:
        bin_expr = F.lit(1)
        for e in edges:
            bin_expr = bin_expr + F.when(v >= F.lit(e), 1).otherwise(0)
    else:
        bin_expr = F.lit(1)
    counts = df.where(v.isNotNull()).groupBy(bin_expr.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out


#: Width of a density bin in bandwidths, and the powers kept of a value's place in it.  The terms left out stay
#: below 1e-12 of a kernel's peak.
BIN_WIDTH, BIN_POWERS = 0.5, 13


def gaussian_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth ``s * n^(-1/5)``.

    Values are summed up in narrow bins, as powers of their distance from the bin's middle.  From
    these sums a Hermite series gives the kernels of all values of a bin at once, so only bins, not
    rows, meet the grid.
    """
    v = F.col(col)
    spark = df.sparkSession
    values = df.where(v.isNotNull())
    st = values.agg(F.count(v).alias("n"), F.min(v).alias("lo"),
                    F.max(v).alias("hi"), F.stddev_samp(v).alias("s")).first()
    n = int(st["n"]) if st is not None else 0
    lo = float(st["lo"]) if n else 0.0
    hi = float(st["hi"]) if n else 0.0
    s = st["s"] if n > 1 else None
    h = float(s) * n ** (-0.2) if s is not None else 0.0
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = [lo + i * step for i in range(points)]
    grid[-1] = hi
    frame = spark.createDataFrame([(i + 1, x) for i, x in enumerate(grid)], "point int, x double")
    if not h > 0:
        return frame.withColumn("density", F.lit(None).cast("double"))
    place = (v - F.lit(lo)) / F.lit(h * BIN_WIDTH)
    bins = values.select(F.floor(place).alias("bin"), ((place - F.floor(place) - 0.5) * BIN_WIDTH).alias("u")).groupBy("bin").agg(
        *[F.sum(F.pow("u", F.lit(m)) / math.factorial(m)).alias(f"m{m}") for m in range(BIN_POWERS)])

    def kernels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(points)
        for pdf in batches:
            for middle, *sums in pdf.itertuples(index=False):
                away = (np.array(grid) - lo) / h - (middle + 0.5) * BIN_WIDTH
                total += np.exp(-away ** 2 / 2) * hermeval(away, sums)
        yield pd.DataFrame({"point": np.arange(1, points + 1), "total": total})

    dens = bins.mapInPandas(kernels, "point int, total double").groupBy("point").agg(
        (F.sum("total") / (n * h * math.sqrt(2.0 * math.pi))).alias("density"))
    return frame.join(dens, "point", "left").select("point", "x", F.greatest("density", F.lit(0.0)).alias("density"))


def calibration_line(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Least-squares line of ``predicted`` on ``actual`` and the range of ``actual``."""
    slope = F.try_divide(F.regr_sxy(predicted, actual), F.regr_sxx(predicted, actual))
    sxx = F.regr_sxx(predicted, actual)
    return df.agg(
        F.when(sxx > 0, slope).alias("slope"),
        F.when(sxx > 0, F.regr_avgy(predicted, actual) - slope * F.regr_avgx(predicted, actual)).alias("intercept"),
        F.min(actual).cast("double").alias("lo"),
        F.max(actual).cast("double").alias("hi"),
    )


def segment_medians(df: DataFrame, segment: str, cols: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """Exact median and non-null count of each column per segment (NULL and NaN skipped)."""
    keys = [*by, segment]
    med = exact_quantiles(df.where(F.col(segment).isNotNull()), cols, [0.5], keys)
    return med.select(*keys, "feature", F.col("threshold").alias("median"), "n")


def segment_sizes(df: DataFrame, segment: str, by: Sequence[str] = (),
                  weight: str | None = None) -> DataFrame:
    """Rows (and optionally summed ``weight``) per segment."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("players")]
    if weight:
        aggs.append(F.coalesce(F.sum(weight), F.lit(0.0)).alias("minutes"))
    return df.where(F.col(segment).isNotNull()).groupBy(*by, segment).agg(*aggs)


def size_map(df: DataFrame, segment: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group a map from segment to row count, and the total."""
    sizes = df.groupBy(*by, segment).agg(F.count(F.lit(1)).cast("bigint").alias("_n"))
    return sizes.groupBy(*by).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.col(segment), F.col("_n"))))).alias("sizes"),
        F.sum("_n").cast("bigint").alias("players"),
    )


def pair_points(df: DataFrame, pairs: Sequence[tuple[str, str, str]], ids: Sequence[str],
                segment: str) -> DataFrame:
    """Scatter points ``(pair, ids..., x, y, segment)`` for chosen feature pairs."""
    return df.select(*ids, segment, F.inline(F.array(*[
        F.struct(F.lit(name).alias("pair"), nan_to_null(x).alias("x"), nan_to_null(y).alias("y"))
        for name, x, y in pairs
    ]))).select("pair", *ids, "x", "y", segment)


def dataset_summary(df: DataFrame, group: str, cols: Sequence[str]) -> DataFrame:
    """Row count, distinct groups, feature count and the exact median of each column, one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(group).alias("teams")).first()
    med = exact_quantiles(df, cols, [0.5]).select("feature", F.col("threshold").alias("median"))
    return med.select("feature", F.lit(int(counts["rows"])).cast("bigint").alias("rows"),
                      F.lit(int(counts["teams"])).cast("bigint").alias("teams"),
                      F.lit(len(cols)).alias("features"), F.col("median").cast("double"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = 10_000) -> DataFrame:
    """Exact linear-interpolated quantiles with memory bounded per group.

    ``percentile`` would hold every distinct value of a group in one reducer.
    Instead a ``percentile_approx`` sketch brackets each target rank: the true
    rank of a sketch value is within ``n / accuracy`` of the one asked, so the
    values between the sketches at ``q -/+ 4 / accuracy`` (and the nearest
    value on either side of them) contain the order statistics at ``floor``
    and ``ceil`` of ``q * (n - 1)``.  Only the distinct values inside the
    bracket are counted, with how many values lie below it, and a window over
    that small set gives each value's ranks.  NULL and NaN are skipped; a column
    without values gets a NULL threshold.  Output: ``by..., feature, q, threshold, n``.
    """
    from pyspark.sql import Window

    by, cols, qs = list(by), list(cols), list(qs)
    margin = 4.0 / accuracy
    long = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), nan_to_null(c).alias("v")) for c in cols])))
    keys = [*by, "feature"]
    probs = sorted({p for q in qs for p in (max(0.0, q - margin), min(1.0, q + margin))})
    sketch = long.groupBy(*keys).agg(F.count("v").alias("n"),
                                     F.percentile_approx("v", probs, accuracy).alias("_s"))
    brackets = sketch.select(*keys, "n", F.inline(F.array(*[
        F.struct(F.lit(q).alias("q"),
                 F.col("_s")[probs.index(max(0.0, q - margin))].alias("lo"),
                 F.col("_s")[probs.index(min(1.0, q + margin))].alias("hi")) for q in qs])))
    # One row per group, feature and quantile: bounded by the groups, so it is broadcast.
    tagged = long.join(F.broadcast(brackets), keys, "inner")
    inside_cond = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    edges = tagged.groupBy(*keys, "q").agg(
        F.count_if(F.col("v") < F.col("lo")).alias("_below"),
        F.count_if(inside_cond).alias("_inside"),
        F.max(F.when(F.col("v") < F.col("lo"), F.col("v"))).alias("_prev"),
        F.min(F.when(F.col("v") > F.col("hi"), F.col("v"))).alias("_next"))
    inside = tagged.where(inside_cond).groupBy(*keys, "q", "v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "q").orderBy("v")
    ranked = (inside.join(edges, [*keys, "q"], "inner")
              .withColumn("_end", F.col("_below") + F.sum("_c").over(w))
              .select(*keys, "q", "v", (F.col("_end") - F.col("_c")).alias("_start"), "_end"))
    # The values next to the bracket hold the ranks just outside it.
    prev = edges.where(F.col("_prev").isNotNull()).select(
        *keys, "q", F.col("_prev").alias("v"), (F.col("_below") - 1).alias("_start"), F.col("_below").alias("_end"))
    nxt = edges.where(F.col("_next").isNotNull()).select(
        *keys, "q", F.col("_next").alias("v"), (F.col("_below") + F.col("_inside")).alias("_start"),
        (F.col("_below") + F.col("_inside") + 1).alias("_end"))
    candidates = ranked.unionByName(prev).unionByName(nxt)
    target = candidates.join(brackets.select(*keys, "q", "n"), [*keys, "q"], "inner").withColumn(
        "_pos", F.col("q") * (F.col("n") - 1))
    lo_rank, hi_rank = F.floor("_pos"), F.ceil("_pos")
    picked = target.groupBy(*keys, "q", "n", "_pos").agg(
        F.max(F.when((F.col("_start") <= lo_rank) & (lo_rank < F.col("_end")), F.col("v"))).alias("_a"),
        F.max(F.when((F.col("_start") <= hi_rank) & (hi_rank < F.col("_end")), F.col("v"))).alias("_b"))
    frac = F.col("_pos") - F.floor("_pos")
    found = picked.select(*keys, "q", (F.col("_a") + (F.col("_b") - F.col("_a")) * frac).alias("threshold"),
                          F.col("n").cast("bigint"))
    empty = brackets.where("n = 0").select(*keys, "q", F.lit(None).cast("double").alias("threshold"), "n")
    return found.unionByName(empty)
