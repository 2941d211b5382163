"""Linear models of one outcome compared on the rows fitted and on rows left out.

Leaving a row out and fitting again changes its error in a known way: with leverage *h*, the row's
error *e* in the whole fit becomes ``e / (1 - h)``.  So one fit per group and model is enough: a pass
gathers each group's cross products, and a second one adds up the errors of both kinds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.operators.moments import covariance_from_gram, grouped_gram

#: Shares of the standardised variance, and distances of a leverage from 1, below this count as zero.
CUTOFF = 1e-9


def _solve(cov: np.ndarray, columns: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Slopes, and the pseudo-inverse of the features' covariance; the target is the last column."""
    if not columns:
        return np.zeros(0), np.zeros((0, 0))
    x, y = cov[np.ix_(columns, columns)], cov[columns, -1]
    scale = np.sqrt(np.diag(x))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(x / np.outer(scale, scale))
    kept = values > CUTOFF * len(columns)
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T / np.outer(scale, scale)
    return inverse @ y, inverse


def compare_models(design: DataFrame, models: Mapping[str, Sequence[str]], target: str, by: Sequence[str]) -> DataFrame:
    """One row per group and model: ``n``, ``terms``, ``r2``, ``adj_r2``, ``rmse``, ``left_out_rmse``.

    Every model has an intercept and the features named for it; ``design`` has no gaps.  Groups are few
    (seasons, say), and each costs a matrix.  The first three measures are null unless there are
    more rows than coefficients, and R² also if the outcome is constant.  The last is null if the other rows
    do not determine the prediction of some row.
    """
    features = list(dict.fromkeys(f for names in models.values() for f in names))
    columns = {model: [features.index(f) for f in names] for model, names in models.items()}
    fits, spread = {}, {}
    for group, (n, sums, cross) in grouped_gram(design, [*features, target], by).items():
        mean, cov = covariance_from_gram(n, sums, cross)
        spread[group] = n, n * float(cov[-1, -1])
        fits[group] = n, mean, {model: _solve(cov, places) for model, places in columns.items()}

    def errors(batches: Iterator) -> Iterator:
        import pandas as pd

        for pdf in batches:
            for group, part in pdf.groupby(list(by), sort=False):
                n, mean, solved = fits[group]
                centred = part[[*features, target]].to_numpy(dtype=float) - mean
                for model, (slopes, inverse) in solved.items():
                    x = centred[:, columns[model]]
                    error = centred[:, -1] - x @ slopes
                    free = 1 - 1 / n - np.einsum("ij,jk,ik->i", x, inverse, x) / n
                    known = free > CUTOFF
                    yield pd.DataFrame([(*group, model, float(error @ error), float(((error[known] / free[known]) ** 2).sum()),
                                         int((~known).sum()))], columns=names)

    names = [*by, "model", "sse", "left_out", "unknown"]
    kinds = ", ".join(f"{b} {design.schema[b].dataType.simpleString()}" for b in by)
    totals = (design.select(*by, *[F.col(c).cast("double") for c in [*features, target]])
              .mapInPandas(errors, f"{kinds}, model string, sse double, left_out double, unknown long")
              .groupBy(*by, "model").agg(*[F.sum(c).alias(c) for c in names[-3:]]).collect())
    rows = []
    for total in totals:
        group = tuple(total[b] for b in by)
        (n, sst), terms = spread[group], len(columns[total["model"]])
        r2 = adjusted = rmse = None
        if n > terms + 1:
            rmse = math.sqrt(total["sse"] / n)
            if sst > 0:
                r2 = 1 - total["sse"] / sst if terms else 0.0
                adjusted = 1 - (1 - r2) * (n - 1) / (n - terms - 1)
        left_out = None if total["unknown"] else math.sqrt(total["left_out"] / n)
        rows.append((*group, total["model"], n, terms, r2, adjusted, rmse, left_out))
    return design.sparkSession.createDataFrame(
        rows, f"{kinds}, model string, n long, terms int, r2 double, adj_r2 double, rmse double, left_out_rmse double")
