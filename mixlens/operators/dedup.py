"""Resolve feed deliveries to current rows.

Feeds deliver the same natural key more than once: exact re-deliveries and
later revisions.  The current row of a key is the one with the greatest
delivery time.  The resolution is one hash aggregation on the natural key
with a map-side partial step, so copies collapse before the shuffle and no
group is larger than the copies of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.functions.columns import season_end_year


def latest_rows(df: DataFrame, keys: Sequence[str], order: str = "loaded_at") -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``; columns and values untouched.

    Rows that share the key and ``order`` are copies, so the pick among them
    does not matter, but it is fixed.  The maximum of a struct of the row keeps
    the values exactly as delivered (NaN stays NaN, NULL stays NULL).
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    payload = [c for c in rest if c != order]
    # The greatest (order, payload...) struct: the latest delivery, and among rows that
    # share it a fixed pick, so a recomputed task always yields the same row.
    packed = df.groupBy(*keys).agg(F.max(F.struct(F.col(order).alias("_o"),
                                                  *[F.col(c) for c in payload])).alias("_row"))
    return packed.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload],
                         F.col("_row._o").alias(order)).select(*df.columns)


def delivery_report(df: DataFrame, keys: Sequence[str], order: str = "loaded_at",
                    period: str = "season", current: DataFrame | None = None) -> DataFrame:
    """Counts of one feed's deliveries: rows in, keys, exact re-deliveries, superseded, late.

    * ``redelivered``: rows equal to another row in every column, beyond the first copy.
    * ``superseded``: ``rows_in - keys - redelivered`` (older revisions of a key).
    * ``late``: current rows delivered after 1 October of the season's second year.

    ``current`` may pass the already resolved (for example stored) current
    rows, which saves resolving them again.

    The feeds deliver rows that share the natural key and delivery time only
    as copies, so distinct rows are distinct ``(keys, order)`` pairs: the
    count shuffles those few columns, not whole rows, and copies collapse
    map-side before the shuffle.
    """
    distinct_rows = df.groupBy(*keys, order).agg(F.count(F.lit(1)).alias("_copies"))
    row_counts = distinct_rows.agg(
        F.sum("_copies").alias("rows_in"), F.count(F.lit(1)).alias("distinct_rows")
    )
    current = current if current is not None else latest_rows(df, keys, order)
    cutoff = F.make_timestamp_ntz(season_end_year(period), F.lit(10), F.lit(1),
                                  F.lit(0), F.lit(0), F.lit(0))
    key_counts = current.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col(order).cast("timestamp_ntz") > cutoff).alias("late"),
    )
    # Two one-row aggregates, stacked and folded into one row.
    both = row_counts.unionByName(key_counts, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("rows_in", "distinct_rows", "keys", "late")]
    )
    return both.select(
        F.col("rows_in").cast("bigint"),
        F.col("keys").cast("bigint"),
        (F.col("rows_in") - F.col("distinct_rows")).cast("bigint").alias("redelivered"),
        (F.col("distinct_rows") - F.col("keys")).cast("bigint").alias("superseded"),
        F.col("late").cast("bigint"),
    )
