"""Rule archetypes of players and the team-by-archetype exposure they add up to.

A player's archetype comes from quartile rules on usage shares: a share is
*high* at or above its 0.75 quantile within the season and type, the labels
earned are collected in rule order, and combination rules reduce them to one
of ten classes.  A team's exposure to an archetype is the per-game minutes of
its players of that class; joined to the team's wins it becomes the design
of the wins models.

Thresholds are aggregated per (season, season type) and joined back on those
keys.  That table has one row per season and type, a bound that does not
grow with the feeds, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mixlens.functions.columns import nan_to_null, sanitize_label
from mixlens.operators.profile import (approx_quantile_thresholds, correlation_matrix, pair_points,
                                       quantile_columns, quantile_thresholds, segment_medians,
                                       segment_sizes, size_map)
from mixlens.operators.relational import exposure_long, lookup, pivot_sum, top_n_per_group
from mixlens.operators.rules import collapse_labels, explode_labels, threshold_labels
from mixlens.plans.common import current_rows, team_outcomes
from mixlens.presets import (ARCHETYPE_COMBOS, ARCHETYPE_RULES, ARCHETYPES, DEFAULT_LABEL, DISCRIMINANT_SHARES,
                             FILLED_SHARES, GROUP, PROFILE_SHARES, REGULAR, SCATTER_PAIRS, SEASON, THRESHOLD_SHARES)
from mixlens.sources.tables import read_table

RULE_SHARES = tuple(dict.fromkeys(c for _, cols in ARCHETYPE_RULES for c in cols))
EXPOSURE_COLUMNS = tuple(sanitize_label(a) for a in ARCHETYPES)


USAGE_COLUMNS = tuple(dict.fromkeys(("min", *THRESHOLD_SHARES, *PROFILE_SHARES, *DISCRIMINANT_SHARES,
                                      *FILLED_SHARES)))


def usage_rows(spark: SparkSession, root: str, season: str | None = SEASON,
               season_type: str | None = REGULAR) -> DataFrame:
    """Current usage rows of one season and type (``None`` for all), narrowed to the shares used."""
    return current_rows(spark, root, "player_usage", season, season_type, cols=USAGE_COLUMNS)


def label_archetypes(usage: DataFrame, q: float = 0.75) -> DataFrame:
    """Add ``labels`` and ``archetype`` using each (season, season type)'s own thresholds."""
    thresholds = quantile_columns(usage, RULE_SHARES, q, by=GROUP)
    joined = usage.join(F.broadcast(thresholds), list(GROUP), "inner")
    labelled = threshold_labels(joined, ARCHETYPE_RULES, {c: f"_t_{c}" for c in RULE_SHARES}, DEFAULT_LABEL)
    return collapse_labels(labelled, ARCHETYPE_COMBOS).drop(*[f"_t_{c}" for c in RULE_SHARES])


def labelled_usage(spark: SparkSession, root: str, season: str | None = SEASON,
                   season_type: str | None = REGULAR) -> DataFrame:
    return label_archetypes(usage_rows(spark, root, season, season_type))


def team_exposure(labelled: DataFrame, by: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """Per team (and ``by``) and each of the ten archetypes: summed per-game minutes, 0 when empty."""
    return exposure_long(labelled, by, "archetype", "min", ARCHETYPES, out="minutes")


def exposure_matrix(labelled: DataFrame, by: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """One row per team, one column per archetype (sanitised name), zeros for gaps."""
    return pivot_sum(labelled, by, "archetype", "min", ARCHETYPES, EXPOSURE_COLUMNS)


# Queries -----------------------------------------------------------------


def usage_quartile_thresholds(spark: SparkSession, root: str, season: str = SEASON,
                              season_type: str = REGULAR) -> DataFrame:
    """Upper-quartile threshold of each usage share: what counts as a high value."""
    usage = usage_rows(spark, root, season, season_type)
    return quantile_thresholds(usage, THRESHOLD_SHARES, 0.75).select("feature", "threshold", "n")


def approx_usage_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate upper quartiles per season and type, for feeds too large for exact quantiles."""
    usage = usage_rows(spark, root, None, None)
    return approx_quantile_thresholds(usage, RULE_SHARES, 0.75, by=GROUP)


def archetype_labels(spark: SparkSession, root: str, season: str = SEASON,
                     season_type: str = REGULAR) -> DataFrame:
    """Every player's rule labels and the one archetype they collapse to."""
    return labelled_usage(spark, root, season, season_type).select("player_id", "team_id", "labels", "archetype")


def archetype_label_rows(spark: SparkSession, root: str, season: str = SEASON,
                         season_type: str = REGULAR) -> DataFrame:
    """One row per rule label a player earns, with its place in rule order."""
    labelled = labelled_usage(spark, root, season, season_type).select("player_id", "team_id", "labels")
    order = F.array(*[F.lit(label) for label, _ in ARCHETYPE_RULES])
    rows = explode_labels(labelled).select("player_id", "team_id", "label")
    # The label's place in rule order; the default label, earned alone, is 1.
    place = F.greatest(F.array_position(order, F.col("label")), F.lit(1)).cast("int")
    return rows.select("player_id", "team_id", "label", place.alias("position"))


def archetype_exposure(spark: SparkSession, root: str, season: str = SEASON,
                       season_type: str = REGULAR) -> DataFrame:
    """Each team's per-game minutes split across the ten archetypes, with its wins."""
    exposure = team_exposure(labelled_usage(spark, root, season, season_type))
    wins = team_outcomes(spark, root, season, season_type).select("team_id", F.col("w").alias("wins"))
    return exposure.join(wins, "team_id", "inner").select("team_id", "archetype", "minutes", "wins")


def archetype_exposure_matrix(spark: SparkSession, root: str, season: str = SEASON,
                              season_type: str = REGULAR) -> DataFrame:
    """Team by archetype matrix of per-game minutes."""
    return exposure_matrix(labelled_usage(spark, root, season, season_type))


def archetype_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Players and total per-game minutes of each archetype per season and type."""
    labelled = labelled_usage(spark, root, None, None)
    return segment_sizes(labelled, "archetype", by=GROUP, weight="min")


def archetype_size_map(spark: SparkSession, root: str) -> DataFrame:
    """Per season and type, a map from archetype to player count."""
    return size_map(labelled_usage(spark, root, None, None), "archetype", by=GROUP)


def exposure_with_abbreviation(spark: SparkSession, root: str, season: str = SEASON,
                               season_type: str = REGULAR) -> DataFrame:
    """Team archetype exposure labelled with the team dimension's abbreviation (NULL if unknown)."""
    exposure = team_exposure(labelled_usage(spark, root, season, season_type))
    teams = read_table(spark, root, "teams")
    return lookup(exposure, teams, "team_id", "abbreviation").select(
        "team_id", "abbreviation", "archetype", "minutes")


def archetype_exposure_all_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Team archetype minutes and wins for every season and type, each with its own thresholds."""
    exposure = team_exposure(labelled_usage(spark, root, None, None), by=(*GROUP, "team_id"))
    wins = team_outcomes(spark, root).select(*GROUP, "team_id", F.col("w").alias("wins"))
    return exposure.join(wins, [*GROUP, "team_id"], "inner").select(
        *GROUP, "team_id", "archetype", "minutes", "wins")


def archetype_medians(spark: SparkSession, root: str, season: str = SEASON,
                      season_type: str = REGULAR) -> DataFrame:
    """Median usage profile of each archetype."""
    labelled = labelled_usage(spark, root, season, season_type)
    return segment_medians(labelled, "archetype", PROFILE_SHARES).select("archetype", "feature", "median", "n")


def archetype_scatter(spark: SparkSession, root: str, season: str = SEASON,
                      season_type: str = REGULAR) -> DataFrame:
    """Scatter points of chosen usage share pairs, coloured by archetype."""
    labelled = labelled_usage(spark, root, season, season_type)
    return pair_points(labelled, SCATTER_PAIRS, ("player_id", "team_id"), "archetype")


def feature_correlation_matrix(spark: SparkSession, root: str, season: str = SEASON,
                               season_type: str = REGULAR) -> DataFrame:
    """Pearson correlation of every pair of archetype exposure columns across teams."""
    matrix = exposure_matrix(labelled_usage(spark, root, season, season_type))
    return correlation_matrix(matrix, EXPOSURE_COLUMNS)


def usage_features_filled(spark: SparkSession, root: str) -> DataFrame:
    """Usage share features of all seasons with every missing or NaN value replaced by 0."""
    usage = usage_rows(spark, root, None, None)
    return usage.select("season", "season_type", "player_id", "team_id",
                        *[F.coalesce(nan_to_null(c), F.lit(0.0)).alias(c) for c in FILLED_SHARES])


def archetype_transitions(spark: SparkSession, root: str, season_type: str = REGULAR) -> DataFrame:
    """How many players of each archetype have which one in the next season, and their share.

    A player with several teams counts once a season, by the team with most games.
    """
    usage = current_rows(spark, root, "player_usage", None, season_type, cols=("gp", *USAGE_COLUMNS))
    players = top_n_per_group(label_archetypes(usage), ("season", "player_id"), "gp", 1, tiebreak=("team_id",))
    year = F.substring("season", 1, 4).cast("int")
    earlier = players.select("season", "player_id", F.col("archetype").alias("from_archetype"), year.alias("year"))
    later = players.select("player_id", F.col("archetype").alias("to_archetype"), (year - 1).alias("year"))
    moves = earlier.join(later, ["player_id", "year"]).groupBy("season", "from_archetype", "to_archetype").agg(
        F.count(F.lit(1)).alias("players"))
    total = F.sum("players").over(Window.partitionBy("season", "from_archetype"))  # at most ten rows each
    return moves.withColumn("share", F.col("players") / total)
