"""Gram-matrix partials: count, sums and cross products of numeric columns in one pass.

A (p + 1) x (p + 1) cross-product matrix is model-sized, but computing it
as one aggregate expression per entry makes a plan with hundreds of
aggregate buffers, which Spark's code generator handles badly.  Instead each
task reduces its own rows with one dense matrix product (NumPy over Arrow
batches, the map-side combine), emits one row per matrix slot, and a tiny
``groupBy(slot).sum`` shuffle adds the partials of all tasks.  Optional
grouping keys give one matrix per group (per class, per season) in the same
pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def slot_count(k: int) -> int:
    return 1 + k + k * (k + 1) // 2


def gram_partials(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Long rows ``(by..., slot, value)`` holding n, column sums and upper-triangle cross products.

    Slot 0 is the row count, slots 1..k the sums, then ``sum(x_i * x_j)``
    for ``i <= j`` in row-major order.  Columns must be free of NULLs.
    """
    cols, by = list(cols), list(by)
    k = len(cols)
    iu = np.triu_indices(k)
    key_fields = [f for f in df.schema.fields if f.name in by]
    schema = T.StructType([*key_fields, T.StructField("slot", T.IntegerType()),
                           T.StructField("value", T.DoubleType())])
    selected = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])

    def partials(batches):
        import pandas as pd

        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(by, sort=False, dropna=False) if by else [((), pdf)]
            for key, part in groups:
                key = key if isinstance(key, tuple) else (key,)
                x = part[cols].to_numpy(dtype=float)
                vec = acc.setdefault(key, np.zeros(slot_count(k)))
                vec[0] += x.shape[0]
                vec[1:1 + k] += x.sum(axis=0)
                vec[1 + k:] += (x.T @ x)[iu]
        rows = []
        for key, vec in acc.items():
            frame = pd.DataFrame({"slot": np.arange(vec.size, dtype=np.int32), "value": vec})
            for name, value in zip(by, key):
                frame.insert(len(frame.columns) - 2, name, value)
            rows.append(frame[[*by, "slot", "value"]])
        if rows:
            yield pd.concat(rows, ignore_index=True)

    return selected.mapInPandas(partials, schema).groupBy(*by, "slot").agg(F.sum("value").alias("value"))


def unpack(values: dict[int, float], k: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, sums, cross)`` from slot values."""
    n = int(round(values.get(0, 0.0)))
    sums = np.array([values.get(1 + i, 0.0) for i in range(k)])
    cross = np.zeros((k, k))
    iu = np.triu_indices(k)
    for s, (i, j) in enumerate(zip(*iu)):
        cross[i, j] = cross[j, i] = values.get(1 + k + s, 0.0)
    return n, sums, cross


def gram(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and cross products of ``cols`` over all rows."""
    rows = gram_partials(df, cols).collect()
    return unpack({r["slot"]: r["value"] for r in rows}, len(cols))


def grouped_gram(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> dict[tuple, tuple]:
    """``{group key: (n, sums, cross)}``; the number of groups must be model-sized (classes)."""
    rows = gram_partials(df, cols, by).collect()
    per: dict[tuple, dict[int, float]] = {}
    for r in rows:
        per.setdefault(tuple(r[b] for b in by), {})[r["slot"]] = r["value"]
    return {key: unpack(vals, len(cols)) for key, vals in per.items()}


def covariance_from_gram(n: int, sums: np.ndarray, cross: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and population covariance."""
    if n == 0:
        k = sums.size
        return np.zeros(k), np.zeros((k, k))
    mean = sums / n
    cov = cross / n - np.outer(mean, mean)
    # A constant column's variance is zero up to the rounding of its sums.
    tol = 1e-12 * (mean * mean)
    const = np.diag(cov) <= tol
    cov[const, :] = 0.0
    cov[:, const] = 0.0
    return mean, cov


def correlation_from_cov(cov: np.ndarray) -> np.ndarray:
    """Pearson correlations; NaN where a column is constant (tolerance relative to its scale)."""
    d = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(d, d)
    const = d <= 0
    corr[const, :] = np.nan
    corr[:, const] = np.nan
    np.fill_diagonal(corr, np.where(const, np.nan, 1.0))
    return np.clip(corr, -1.0, 1.0)
