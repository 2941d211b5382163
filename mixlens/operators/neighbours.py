"""Exact nearest neighbours of every row.

Rows are dealt into cells around hash-chosen pivots, and large cells into blocks.  Each row first looks
at its own block; the distance of its k-th neighbour there bounds how far the true ones can be.  By the
triangle inequality, most other cells then lie too far off, and only the rest are searched.  No pair of
rows leaves a task, only the best ``k`` per row and block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mixlens.sources.store import materialized

#: Most rows of a block, so the distances of a task stay in memory.
BLOCK_ROWS = 2048
MOST_PIVOTS = 1024


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances between rows, added up one feature at a time, so that equal rows give equal sums."""
    out = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T):
        out += (a[:, None] - b[None, :]) ** 2
    return np.sqrt(out)


def _best(ids: np.ndarray, x: np.ndarray, others: np.ndarray, y: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest others of each row, ties to the lower id."""
    order = np.argsort(others, kind="stable")
    others, distance = others[order], _distances(x, y[order])
    distance[ids[:, None] == others[None, :]] = np.inf
    near = np.argsort(distance, axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({"id": np.repeat(ids, near.shape[1]), "other": others[near].ravel(),
                          "distance": np.take_along_axis(distance, near, axis=1).ravel()})
    return found[np.isfinite(found["distance"])]


def nearest_neighbours(df: DataFrame, key: str, features: Sequence[str], k: int = 5,
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``position`` (1 is the nearest), ``other`` and ``distance`` of the ``k`` nearest other rows.

    ``key`` is a unique long, and the features have no gaps.  Distance is Euclidean; ties go to the lower
    id.  With fewer than ``k`` other rows, all are returned.  Equal rows are searched once, as one point.
    """
    rows = materialized(df.select(F.col(key).cast("long").alias("id"),
                                  F.array(*[F.col(f).cast("double") for f in features]).alias("x")), "neighbour-rows")
    # A row's matches lie among the lowest ids of its own point and of the k nearest other points.
    lowest = rows.withColumn("at", F.row_number().over(Window.partitionBy("x").orderBy("id"))).where(F.col("at") <= k + 1)
    points = materialized(lowest.groupBy("x").agg(F.sort_array(F.collect_list("id")).alias("ids")), "neighbour-points")
    near = _nearest_points(points.select(F.col("ids")[0].alias("id"), "x"), k, block_rows)
    others = near.join(points.select(F.col("ids")[0].alias("other"), "ids"), "other").select(
        "id", "distance", F.explode("ids").alias("other"))
    same = points.select(F.col("ids")[0].alias("id"), F.lit(0.0).alias("distance"), F.explode("ids").alias("other"))
    matches = same.unionByName(others).groupBy("id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, k + 1).alias("matches"))
    told = rows.join(points.select("x", F.col("ids")[0].alias("point")), "x").join(matches.withColumnRenamed("id", "point"), "point")
    best = F.slice(F.filter("matches", lambda match: match.other != F.col("id")), 1, k)
    return told.select("id", F.posexplode(best).alias("at", "b")).select(
        "id", (F.col("at") + 1).cast("int").alias("position"), F.col("b.other").alias("other"), F.col("b.distance").alias("distance"))


def _nearest_points(rows: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The ``k`` nearest others (``id``, ``other``, ``distance``) of distinct points ``x``."""
    wanted = min(MOST_PIVOTS, math.ceil(rows.count() / block_rows) * 4)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(max(wanted, 1)).collect()
    pivots = np.array([r["x"] for r in chosen], dtype=float)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                distance = _distances(np.stack(pdf["x"]), pivots)
                yield pdf.assign(cell=distance.argmin(axis=1), away=distance.min(axis=1))

    dealt = rows.mapInPandas(deal, "id long, x array<double>, cell long, away double")
    sizes = {r["cell"]: r for r in dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()}
    blocks = np.array([math.ceil(sizes[c]["n"] / block_rows) if c in sizes else 0 for c in range(len(pivots))])
    radius = np.array([sizes[c]["radius"] if c in sizes else 0.0 for c in range(len(pivots))])
    first = np.cumsum(blocks) - blocks
    numbers = F.array(*[F.lit(int(b)) for b in first]), F.array(*[F.lit(int(b)) for b in np.maximum(blocks, 1)])
    block = F.get(numbers[0], F.col("cell").cast("int")) + F.pmod(F.xxhash64("id"), F.get(numbers[1], F.col("cell").cast("int")))
    placed = materialized(dealt.select("id", "x", "cell", "away", block.cast("long").alias("block")), "neighbour-blocks")

    def own_block(pdf: pd.DataFrame) -> pd.DataFrame:
        """The best of the row's own block, and the other blocks that may hold nearer rows."""
        ids, x = pdf["id"].to_numpy(), np.stack(pdf["x"])
        found = _best(ids, x, ids, x, k)
        furthest = found.groupby("id")["distance"].agg(["size", "max"]).reindex(ids)
        reach = np.where(furthest["size"] >= k, furthest["max"], np.inf) * (1 + 1e-9) + 1e-12
        to_pivots = _distances(x, pivots)
        # A cell's rows are within its radius of its pivot, and nearer to that pivot than to any other.
        least = np.maximum(to_pivots - radius, (to_pivots - to_pivots.min(axis=1, keepdims=True)) / 2)
        search = [[b for c in np.flatnonzero((low <= far) & (blocks > 0)) for b in range(first[c], first[c] + blocks[c]) if b != own]
                  for low, far, own in zip(least, reach, pdf["block"])]
        lists = found.groupby("id").agg(others=("other", list), distances=("distance", list)).reindex(ids)
        return pd.DataFrame({"id": ids, "x": list(x), "search": search,
                             "others": [v if isinstance(v, list) else [] for v in lists["others"]],
                             "distances": [v if isinstance(v, list) else [] for v in lists["distances"]]})

    near = materialized(placed.groupBy("block").applyInPandas(
        own_block, "id long, x array<double>, search array<long>, others array<long>, distances array<double>"), "neighbour-bounds")

    def other_block(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or members.empty:
            return pd.DataFrame({"id": [], "other": [], "distance": []})
        x, ids = np.stack(queries["x"]), queries["id"].to_numpy()
        return pd.concat([_best(ids[i:i + block_rows], x[i:i + block_rows], members["id"].to_numpy(), np.stack(members["x"]), k)
                          for i in range(0, len(ids), block_rows)])

    queries = near.select("id", "x", F.explode("search").alias("target"))
    others = queries.groupBy("target").cogroup(placed.groupBy("block")).applyInPandas(
        other_block, "id long, other long, distance double")
    own = near.select("id", F.inline(F.arrays_zip(F.col("others").alias("other"), F.col("distances").alias("distance"))))
    found = own.toDF("id", "other", "distance").unionByName(others)
    best = found.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, k).alias("best"))
    return best.select("id", F.inline("best")).select("id", "other", "distance")
