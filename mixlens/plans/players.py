"""Reports on players across teams and seasons: combined seasons, a directory, and how rosters carry over."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mixlens.functions.columns import nan_to_null, plain_rate, season_start_year
from mixlens.plans.common import current_rows, team_outcomes
from mixlens.presets import BASE, GROUP, REGULAR

#: Totals of a player's season, in the order they are reported.
SEASON_TOTALS = ("min", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "ast", "tov", "stl", "blk", "pf",
                 "pfd", "pts")
SHOOTING = {"fg_pct": ("fgm", "fga"), "fg3_pct": ("fg3m", "fg3a"), "ft_pct": ("ftm", "fta")}
WHITE_SPACE = r"[\p{Z}\t-\r\x85]+"


def _whole_sum(value: Column) -> Column:
    """The sum, or null if any row lacks the value: a partial sum would mislead."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))


def combined_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """One line per player, season and type: totals over all teams, shooting percentages of the summed shots.

    ``main_team_id`` is the team with most minutes; ties go to the lower id.
    """
    rows = current_rows(spark, root, BASE, cols=("gp", *SEASON_TOTALS))
    most = F.max(F.struct(nan_to_null("min").alias("min"), (-F.col("team_id")).alias("team")))
    whole = rows.groupBy(*GROUP, "player_id").agg(
        F.count(F.lit(1)).alias("teams"), (-most["team"]).alias("main_team_id"), _whole_sum(F.col("gp")).alias("gp"),
        *[_whole_sum(nan_to_null(c)).alias(c) for c in SEASON_TOTALS])
    return whole.select("*", *[plain_rate(made, tried).alias(name) for name, (made, tried) in SHOOTING.items()])


@F.pandas_udf(StringType())
def _composed(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.str.normalize("NFC")


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """One entry per player id: the most frequent spelling of the name, and career totals.

    Spellings are compared in composed Unicode form with single blanks; ties go to the last in code
    point order.  Names are cleaned once per player and spelling, not once per row.
    """
    rows = current_rows(spark, root, BASE, cols=("player_name", "gp", "min"))
    spelled = rows.groupBy("player_id", "player_name").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("season").alias("seasons"), F.collect_set("team_id").alias("teams"),
        F.sum("gp").alias("games"), F.sum("min").alias("minutes"))
    clean = F.trim(F.regexp_replace(_composed("player_name"), WHITE_SPACE, " "))
    merged = spelled.withColumn("name", clean).groupBy("player_id", "name").agg(
        F.sum("n").alias("n"), F.flatten(F.collect_list("seasons")).alias("seasons"),
        F.flatten(F.collect_list("teams")).alias("teams"), F.sum("games").alias("games"), F.sum("minutes").alias("minutes"))
    players = merged.groupBy("player_id").agg(
        F.max(F.when(F.col("name").isNotNull(), F.struct("n", "name")))["name"].alias("player_name"),
        F.array_distinct(F.flatten(F.collect_list("seasons"))).alias("seasons"),
        F.array_distinct(F.flatten(F.collect_list("teams"))).alias("teams"),
        F.sum("games").alias("games"), F.sum("minutes").alias("minutes"))
    return players.select(
        "player_id", "player_name", F.array_min("seasons").alias("first_season"), F.array_max("seasons").alias("last_season"),
        F.size("seasons").cast("long").alias("seasons"), F.size("teams").cast("long").alias("teams"), "games", "minutes")


def roster_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Shares of a team's minutes by players it kept, players from other teams and new ones, with its change in wins.

    Regular seasons; only teams that also played the season before.
    """
    year = season_start_year("season").alias("year")
    rows = current_rows(spark, root, BASE, season_type=REGULAR, cols=("min",)).select("season", year, "team_id", "player_id", "min")
    # A player has few teams a season, so this is one short row per player and season.
    before = rows.groupBy("player_id", (F.col("year") + 1).alias("year")).agg(F.collect_set("team_id").alias("past_teams"))
    kind = (F.when(F.col("past_teams").isNull(), "new")
            .when(F.array_contains("past_teams", F.col("team_id")), "returning").otherwise("moved"))
    teams = rows.join(before, ["player_id", "year"], "left").withColumn("kind", kind).groupBy("season", "year", "team_id").agg(
        F.count(F.lit(1)).alias("players"), F.sum("min").alias("minutes"),
        *[F.sum(F.when(F.col("kind") == k, F.col("min")).otherwise(0.0)).alias(k) for k in ("returning", "moved", "new")])
    wins = team_outcomes(spark, root, season_type=REGULAR).select("team_id", year, "w")
    change = wins.join(wins.select("team_id", (F.col("year") + 1).alias("year"), F.col("w").alias("w_before")),
                       ["team_id", "year"]).select("team_id", "year", (F.col("w") - F.col("w_before")).alias("wins_change"))
    played = teams.select("team_id", (F.col("year") + 1).alias("year"))
    return teams.join(played, ["team_id", "year"]).join(change, ["team_id", "year"], "left").select(
        "season", "team_id", "players", *[plain_rate(k, "minutes").alias(f"{k}_share") for k in ("returning", "moved", "new")],
        "wins_change")
