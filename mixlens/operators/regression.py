"""Least squares with significance tests and backward elimination, from one moment aggregate.

One pass reduces the rows to their *moments*: the count, the sums and the
cross products of the features and the target (see
:mod:`mixlens.operators.moments`).  Those are model-sized (a (p + 1) x
(p + 1) matrix), so the fit, its standard errors, every refit of the
elimination and the F test are solved on that matrix alone, with no rescan.
Fitted values and residuals are a projection of built-in expressions, and
their metrics are one more aggregation.  Grouped fits (one model per season)
reduce each group to its own matrix and solve each group in a grouped pandas
function.

Conventions:

* ``df = n - rank``, ``s^2 = SSE / df``, ``se_j = sqrt(s^2 (X'X)^+_jj)``.
* Singular designs are solved by pseudo-inverse; the rank replaces ``p + c``.
* The intercept term is named ``const``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mixlens.functions.stats import f_upper_p, t_two_sided_p
from mixlens.operators.moments import covariance_from_gram, gram, gram_partials, unpack

CONST = "const"


@dataclass
class Moments:
    """Count, means and population co-moments of ``names`` (target last)."""

    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def raw_cross(self) -> np.ndarray:
        """Uncentred cross products ``sum(a * b)``."""
        return self.n * (self.cov + np.outer(self.mean, self.mean))


def moments_from_gram(cols: Sequence[str], n: int, sums: np.ndarray, cross: np.ndarray) -> Moments:
    mean, cov = covariance_from_gram(n, sums, cross)
    return Moments(list(cols), n, mean, cov)


def complete_rows(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Rows with a non-null target and features; NaN counts as missing."""
    cond = F.lit(True)
    for c in [*features, target]:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """Count, means and co-moments of the complete rows, from one Gram pass."""
    cols = [*features, target]
    n, sums, cross = gram(complete_rows(df, features, target), cols)
    return moments_from_gram(cols, n, sums, cross)


@dataclass
class LinearFit:
    terms: list[str]
    intercept: bool
    coef: dict[str, float]
    std_err: dict[str, float | None]
    t: dict[str, float | None]
    p: dict[str, float | None]
    n: int
    rank: int
    df_resid: int
    sse: float
    sst_centred: float
    sst_raw: float
    features: list[str] = field(default_factory=list)

    def rows(self, model: str) -> list[tuple]:
        return [(model, t, self.coef[t], self.std_err[t], self.t[t], self.p[t]) for t in self.terms]

    @property
    def slopes(self) -> list[str]:
        return [t for t in self.terms if t != CONST]

    def predict(self) -> Column:
        expr = F.lit(self.coef.get(CONST, 0.0)) if self.intercept else F.lit(0.0)
        for name in self.slopes:
            expr = expr + F.col(name) * F.lit(self.coef[name])
        return expr


#: Eigenvalues of X'X below this share of the largest one count as zero.
EIGEN_CUTOFF = 1e-13


def _pseudo_inverse(xtx: np.ndarray) -> tuple[int, np.ndarray]:
    """Rank of a design ``X`` and the pseudo-inverse of ``X'X``, from one eigendecomposition."""
    values, vectors = np.linalg.eigh(xtx)
    kept = values > EIGEN_CUTOFF * max(float(values.max()), 0.0)
    return int(kept.sum()), (vectors[:, kept] / values[kept]) @ vectors[:, kept].T


def ols_from_moments(m: Moments, features: Sequence[str], intercept: bool = True) -> LinearFit:
    """Least squares of the last moment name on ``features`` (a subset of the moment names)."""
    idx = [m.names.index(f) for f in features]
    y = len(m.names) - 1
    n = m.n
    raw = m.raw_cross()
    if intercept:
        # Design [1, X]: cross products from means and co-moments.
        k = len(idx) + 1
        xtx = np.empty((k, k))
        xtx[0, 0] = n
        xtx[0, 1:] = xtx[1:, 0] = n * m.mean[idx]
        xtx[1:, 1:] = raw[np.ix_(idx, idx)]
        xty = np.concatenate([[n * m.mean[y]], raw[idx, y]])
        terms = [CONST, *features]
    else:
        xtx = raw[np.ix_(idx, idx)]
        xty = raw[idx, y]
        terms = list(features)
    yty = raw[y, y]
    sst_c = n * m.cov[y, y]
    k = len(terms)
    if k == 0:
        return LinearFit([], intercept, {}, {}, {}, {}, n, 0, n, float(yty), float(sst_c), float(yty),
                         list(features))
    # Centred, scaled system for accuracy when it is of full rank; pseudo-inverse otherwise.
    rank, xtx_inv = _pseudo_inverse(xtx)
    if rank == k:
        xtx_inv = _inverse_scaled(m, idx, intercept, xtx)
    beta = xtx_inv @ xty
    if intercept and rank == k:
        # Solve slopes on centred moments, intercept from the means.
        c = m.cov[np.ix_(idx, idx)]
        cxy = m.cov[idx, y]
        d = np.sqrt(np.diag(c))
        d[d == 0] = 1.0
        slopes = (np.linalg.solve(c / np.outer(d, d), cxy / d)) / d
        beta = np.concatenate([[m.mean[y] - m.mean[idx] @ slopes], slopes])
        sse = n * (m.cov[y, y] - slopes @ cxy)
    else:
        sse = yty - 2.0 * beta @ xty + beta @ xtx @ beta
    sse = max(float(sse), 0.0)
    df_resid = n - rank
    s2 = sse / df_resid if df_resid > 0 else None
    coef, se, tv, pv = {}, {}, {}, {}
    for j, name in enumerate(terms):
        coef[name] = float(beta[j])
        var = xtx_inv[j, j]
        if s2 is None or var <= 0 or not math.isfinite(var):
            se[name] = math.sqrt(s2 * var) if (s2 is not None and var == 0) else None
            tv[name] = None
            pv[name] = None
            if se[name] is not None and se[name] > 0:
                tv[name] = coef[name] / se[name]
                pv[name] = t_two_sided_p(tv[name], df_resid)
            continue
        se[name] = math.sqrt(s2 * var)
        if se[name] > 0:
            tv[name] = coef[name] / se[name]
            pv[name] = t_two_sided_p(tv[name], df_resid)
        else:
            tv[name] = None
            pv[name] = None
    return LinearFit(terms, intercept, coef, se, tv, pv, n, rank, df_resid, sse, float(sst_c), float(yty),
                     list(features))


def _inverse_scaled(m: Moments, idx: list[int], intercept: bool, xtx: np.ndarray) -> np.ndarray:
    d = np.sqrt(np.diag(xtx))
    d[d == 0] = 1.0
    scaled = xtx / np.outer(d, d)
    return np.linalg.inv(scaled) / np.outer(d, d)


def backward_eliminate(m: Moments, features: Sequence[str], intercept: bool = True,
                       alpha: float = 0.05) -> tuple[LinearFit, LinearFit]:
    """Full fit, then drop one term per round while the worst p-value exceeds ``alpha``.

    The worst term is the one with an undefined p-value, else the largest
    p-value; ties go to the earlier feature.  ``const`` is never dropped.
    """
    current = list(features)
    full = ols_from_moments(m, current, intercept)
    fit = full
    while current:
        cands = [t for t in fit.terms if t != CONST]
        undefined = [t for t in cands if fit.p[t] is None]
        if undefined:
            worst = undefined[0]
        else:
            worst = max(cands, key=lambda t: (fit.p[t], -cands.index(t)))
            if fit.p[worst] <= alpha:
                break
        current.remove(worst)
        fit = ols_from_moments(m, current, intercept)
    return full, fit


COEF_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()), T.StructField("std_err", T.DoubleType()),
    T.StructField("t", T.DoubleType()), T.StructField("p", T.DoubleType()),
])


def coefficient_table(spark, fits: Sequence[tuple[str, LinearFit]]) -> DataFrame:
    rows = [r for model, fit in fits for r in fit.rows(model)]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def with_prediction(df: DataFrame, fit: LinearFit, target: str, out: str = "fitted") -> DataFrame:
    return df.withColumn(out, fit.predict()).withColumn("residual", F.col(target) - F.col(out))


def fit_metrics(df: DataFrame, fit: LinearFit, target: str) -> dict:
    """n, SSE, MAE, MSE, RMSE, centred R^2, adjusted R^2, F and its p from one pass over the rows."""
    pred = with_prediction(complete_rows(df, fit.features, target), fit, target)
    row = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.avg(F.abs("residual")).alias("mae"),
        F.var_pop(target).alias("var_y"),
        F.sum(F.col(target) * F.col(target)).alias("yy"),
    ).first()
    return metrics_from_sums(int(row["n"]), row["sse"], row["mae"], row["var_y"], row["yy"],
                             len(fit.slopes), fit.intercept)


def metrics_from_sums(n: int, sse, mae, var_y, yy, terms: int, intercept: bool) -> dict:
    out = {"n": n, "terms": terms, "r2": None, "adj_r2": None, "mae": None, "mse": None,
           "rmse": None, "f": None, "f_p": None}
    if n == 0 or sse is None:
        return out
    sse = float(sse)
    sst = float(var_y) * n if var_y is not None else None
    out["mae"] = float(mae)
    out["mse"] = sse / n
    out["rmse"] = math.sqrt(sse / n)
    if sst is not None and sst > 0:
        out["r2"] = 1.0 - sse / sst
        if n - terms - 1 > 0:
            out["adj_r2"] = 1.0 - (1.0 - out["r2"]) * (n - 1) / (n - terms - 1)
    if terms > 0:
        total = sst if intercept else float(yy)
        d2 = n - terms - 1 if intercept else n - terms
        if total is not None and d2 > 0 and sse > 0:
            out["f"] = ((total - sse) / terms) / (sse / d2)
            out["f_p"] = f_upper_p(out["f"], terms, d2)
    return out


def grouped_ols(df: DataFrame, by: Sequence[str], features: Sequence[str], target: str,
                intercept: bool = True) -> DataFrame:
    """One least-squares fit per group: ``by..., term, coef, p, n``.

    Spark reduces each group's complete rows to Gram slots in one pass;
    each group's slots are then solved in a grouped pandas function, so the
    number of groups can grow without anything passing through the driver.
    """
    by, features = list(by), list(features)
    cols = [*features, target]
    slots = gram_partials(complete_rows(df, features, target), cols, by)
    key_fields = [f for f in slots.schema.fields if f.name in by]
    schema = T.StructType([*key_fields, T.StructField("term", T.StringType()),
                           T.StructField("coef", T.DoubleType()), T.StructField("p", T.DoubleType()),
                           T.StructField("n", T.LongType())])

    def solve(pdf):
        import pandas as pd

        values = dict(zip(pdf["slot"].astype(int), pdf["value"].astype(float)))
        n, sums, cross = unpack(values, len(cols))
        fit = ols_from_moments(moments_from_gram(cols, n, sums, cross), features, intercept)
        key = {b: pdf[b].iloc[0] for b in by}
        rows = [{**key, "term": t, "coef": fit.coef[t], "p": fit.p[t], "n": n} for t in fit.terms]
        return pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return slots.groupBy(*by).applyInPandas(solve, schema)


def prediction_table(df: DataFrame, key: Sequence[str], actual: str, predicted: str,
                     places: int = 2) -> DataFrame:
    """``key..., actual, predicted`` rounded half to even, and ``residual = actual - predicted`` unrounded."""
    from mixlens.functions.columns import round_half_even

    return df.select(*key, F.col(actual).alias("actual"), round_half_even(predicted, places).alias("predicted"),
                     (F.col(actual) - F.col(predicted)).alias("residual"))


def many_fit_metrics(df: DataFrame, fits: Sequence[tuple[str, LinearFit]]) -> list[dict]:
    """:func:`fit_metrics` of several fits of the same design in one aggregation.

    Each fit is ``(target, fit)``; its rows are the design rows complete in
    its target and features, selected inside the aggregates.
    """
    cols, aggs = [], []
    for i, (target, fit) in enumerate(fits):
        ok = F.lit(True)
        for c in [*fit.features, target]:
            ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
        # Residuals are projected first, so each fitted value is computed once per row.
        cols += [F.when(ok, F.col(target) - fit.predict()).alias(f"_r{i}"),
                 F.when(ok, F.col(target).cast("double")).alias(f"_y{i}")]
        r, y = F.col(f"_r{i}"), F.col(f"_y{i}")
        aggs += [F.count(r).alias(f"_n{i}"), F.sum(r * r).alias(f"_sse{i}"), F.avg(F.abs(r)).alias(f"_mae{i}"),
                 F.var_pop(y).alias(f"_var{i}"), F.sum(y * y).alias(f"_yy{i}")]
    row = df.select(*cols).agg(*aggs).first()
    return [metrics_from_sums(int(row[f"_n{i}"]), row[f"_sse{i}"], row[f"_mae{i}"], row[f"_var{i}"],
                              row[f"_yy{i}"], len(fit.slopes), fit.intercept)
            for i, (_, fit) in enumerate(fits)]
