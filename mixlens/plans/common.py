"""Shared building blocks of the plans: current feed rows and team outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators.dedup import latest_rows
from mixlens.presets import PLAYER_KEY, TEAM_KEY
from mixlens.sources.tables import read_slice

NATURAL_KEYS = {
    "player_seasons": PLAYER_KEY,
    "player_usage": PLAYER_KEY,
    "player_advanced": PLAYER_KEY,
    "player_misc": PLAYER_KEY,
    "player_scoring": PLAYER_KEY,
    "team_seasons": TEAM_KEY,
}


def current_rows(spark: SparkSession, root: str, table: str, season: str | None = None,
                 season_type: str | None = None, cols: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Current rows (greatest ``loaded_at`` per natural key) of a feed, optionally one season and type.

    The season selectors are applied before the resolution, so they reach
    the Parquet scan as pushed filters.  ``cols`` narrows the rows to the
    measures a plan needs before the shuffle (the scan then reads only those).
    """
    df = read_slice(spark, root, table, season=season, season_type=season_type)
    keys = NATURAL_KEYS[table]
    # Keys are never null in the feeds; stating it keeps every branch built on these rows
    # identical, so the planner reuses one shuffle instead of repeating it.
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    if cols is not None:
        wanted = [*keys, *[c for c in cols if c not in keys and c != "loaded_at"], "loaded_at"]
        df = df.select(*wanted)
    return latest_rows(df, keys)


def team_outcomes(spark: SparkSession, root: str, season: str | None = None,
                  season_type: str | None = None, cols: tuple[str, ...] = ("w",)) -> DataFrame:
    """``season, season_type, team_id`` and outcome columns of the current team rows."""
    teams = current_rows(spark, root, "team_seasons", season, season_type, cols=cols)
    return teams.select("season", "season_type", "team_id", *cols)

