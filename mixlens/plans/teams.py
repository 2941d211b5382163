"""Team-level reports: per-game statistics, their link to wins, ranks, previews, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators.profile import target_correlation
from mixlens.operators.relational import first_per_key, lookup, ordered_position, rank_min, top_n_per_group
from mixlens.plans.common import current_rows
from mixlens.presets import GROUP, REGULAR, SEASON, WEIGHTED_STATS
from mixlens.functions.columns import plain_rate
from mixlens.sources.tables import read_table

PG = tuple(f"{s}_pg" for s in WEIGHTED_STATS)


def team_rates(spark: SparkSession, root: str, season: str | None = None,
               season_type: str | None = None) -> DataFrame:
    """Current team rows with ``<stat>_pg = stat / gp`` (NULL on a zero ``gp``) and wins."""
    teams = current_rows(spark, root, "team_seasons", season, season_type, cols=("gp", "w", *WEIGHTED_STATS))
    return teams.select(*GROUP, "team_id", "w", *[plain_rate(s, "gp").alias(f"{s}_pg") for s in WEIGHTED_STATS])


def team_per_game_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-game team statistics for the eleven weighted statistics, plus wins."""
    return team_rates(spark, root)


def _drivers(rates: DataFrame, by: tuple[str, ...], include_target: bool) -> DataFrame:
    corr = target_correlation(rates, PG, "w", by=by, include_target=include_target)
    return ordered_position(corr, "corr", by=by, tiebreak=("feature",))


def team_stat_win_drivers(spark: SparkSession, root: str, season: str = SEASON,
                          season_type: str = REGULAR) -> DataFrame:
    """The eleven per-game statistics (and wins itself) ranked by correlation with wins."""
    rates = team_rates(spark, root, season, season_type)
    return _drivers(rates, (), True).select("feature", "corr", "position")


def win_drivers_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each per-game statistic with wins, per season and type."""
    rates = team_rates(spark, root)
    return _drivers(rates, GROUP, False).select(*GROUP, F.regexp_replace("feature", "_pg$", "").alias("feature"), "corr", "position")


def team_rating_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Offensive, defensive (fewest allowed first) and net rating ranks per season and type."""
    teams = current_rows(spark, root, "team_seasons", cols=("off_rating", "def_rating", "net_rating"))
    ranked = rank_min(teams, [("off_rating", True, "off_rank"), ("def_rating", False, "def_rank"),
                              ("net_rating", True, "net_rank")], by=GROUP)
    return ranked.select(*GROUP, "team_id", "off_rank", "def_rank", "net_rank")


def team_win_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five teams with most wins per season and type, with the team's abbreviation."""
    teams = current_rows(spark, root, "team_seasons", cols=("w",)).where(F.col("w").isNotNull())
    top = top_n_per_group(teams, GROUP, "w", n, tiebreak=("team_id",), position="position")
    named = lookup(top, read_table(spark, root, "teams"), "team_id", "abbreviation")
    return named.select(*GROUP, F.col("position").cast("int"), "team_id", "abbreviation", "w")


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    """League tables: each league's teams ranked by share of games won, with games behind the leader."""
    teams = current_rows(spark, root, "team_seasons", cols=("gp", "w", "l"))
    home = read_table(spark, root, "teams").join(read_table(spark, root, "leagues"), "league_id").select(
        "team_id", "league_id", "league_code").dropDuplicates(["team_id"])
    wins = F.coalesce("w", F.col("gp") - F.col("l"))
    rows = teams.join(home, "team_id").select(
        *GROUP, "league_id", "league_code", "team_id", wins.alias("wins"), F.col("l").alias("losses"),
        F.try_divide(wins.cast("double"), wins + F.col("l")).alias("win_share"), (wins - F.col("l")).alias("_ahead"))
    ranked = rank_min(rows, [("win_share", True, "position")], by=(*GROUP, "league_id"))
    best = rows.groupBy(*GROUP, "league_id").agg(F.max("_ahead").alias("_best"))
    return ranked.join(best, [*GROUP, "league_id"]).select(
        *GROUP, "league_code", "team_id", F.col("position").cast("long"), "wins", "losses", "win_share",
        ((F.col("_best") - F.col("_ahead")) / 2).alias("games_behind"))


def team_abbreviation_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First abbreviation each team id had in the play-type feed, against the team dimension's current one."""
    slices = read_table(spark, root, "team_playtypes").select("team_id", "team_abbreviation", "loaded_at")
    first = first_per_key(slices, ("team_id",), "team_abbreviation", ("loaded_at",), out="first_abbreviation")
    named = lookup(first, read_table(spark, root, "teams"), "team_id", "abbreviation", alias="current_abbreviation")
    changed = F.when(F.col("current_abbreviation").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.upper(F.trim("first_abbreviation")) != F.col("current_abbreviation"))
    return named.select("team_id", "first_abbreviation", "current_abbreviation", changed.alias("changed"))
