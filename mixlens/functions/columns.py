"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates skip it.

    Spark orders NaN above every number (``NaN >= x`` is true) and
    ``coalesce`` keeps it, so feeds that mark gaps with NaN are cleaned here.
    """
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def zero_fill(c: str | Column) -> Column:
    """NULL and NaN become 0.0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def guarded_rate(total: str | Column, per: str | Column) -> Column:
    """``total / per`` when ``per > 0``; 0 when ``per`` is 0 or NULL; NULL when ``total`` is NULL."""
    total, per = col_of(total), col_of(per)
    return (
        F.when(total.isNull(), F.lit(None).cast("double"))
        .when(per.isNull() | (per <= 0), F.lit(0.0))
        .otherwise(total.cast("double") / per.cast("double"))
    )


def plain_rate(total: str | Column, per: str | Column) -> Column:
    """``total / per`` with no guard: NULL when ``per`` is 0 or either side is NULL."""
    total, per = col_of(total), col_of(per)
    return F.try_divide(total.cast("double"), per.cast("double"))


def to_percent(c: str | Column) -> Column:
    """A fraction 0..1 as a percentage."""
    return col_of(c) * F.lit(100.0)


def category_key(kind: str | Column, side: str | Column) -> Column:
    """``lower(trim(kind)) || '_' || lower(trim(side))``, e.g. ``prballhandler_offensive``."""
    return F.concat_ws("_", F.lower(F.trim(col_of(kind))), F.lower(F.trim(col_of(side))))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, as NumPy's ``round`` does on ``x * 10**places``."""
    scale = float(10 ** places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def sanitize_label(label: str) -> str:
    """A label as a column name: lower case, with '/', '-' and spaces turned to '_'."""
    return re.sub(r"[/\- ]", "_", label.lower())


def season_start_year(season: str | Column) -> Column:
    """First calendar year of a season string such as '2019-20' (-> 2019)."""
    return F.substring(col_of(season), 1, 4).cast("int")


def season_end_year(season: str | Column) -> Column:
    """Second calendar year of a season string such as '2019-20' (-> 2020)."""
    return season_start_year(season) + F.lit(1)
