"""The wide player-season table and the feature sets derived from it.

The wide table joins the six measure families of a player and team into one
row: Base totals cut to the ten players with most minutes per team, the other
families suffixed with their name, and per-game rates.  Families are resolved
to current rows by an aggregation on the natural key, and they are joined on
that same key, so the joins reuse the aggregation's hash partitioning instead
of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.columns import guarded_rate, nan_to_null, plain_rate, zero_fill
from mixlens.operators.features import fill_zero, minmax_scale, minmax_scale_subset, weight_features
from mixlens.operators.profile import box_stats, dataset_summary as summarize
from mixlens.operators.relational import join_families, suffix_columns, top_n_per_group
from mixlens.plans.common import current_rows
from mixlens.presets import (ADVANCED_RATE_STATS, BASE, BASE_RATE_STATS, FAMILIES, GROUP, MISC_RATE_STATS,
                             MIXED_ADVANCED, MIXED_FEATURES, MIXED_OPPONENT, MIXED_SCORING, MIXED_USAGE,
                             PLAYER_KEY, REGULAR, SEASON, STAT_WEIGHTS, USAGE_WEIGHTS, WEIGHTED_STATS)
from mixlens.sources.store import csv_sink, dataset_store, write_and_reload
from mixlens.sources.tables import csv_scan

IDS = ("player_id", "team_id")
WIDE_RATES = (*BASE_RATE_STATS, *[f"{c}_misc" for c in MISC_RATE_STATS],
              *[f"{c}_advanced" for c in ADVANCED_RATE_STATS])


def top_minutes(base: DataFrame, n: int = 10, position: str | None = None) -> DataFrame:
    """The ``n`` rows with most total minutes per team season, ties to the lower player id."""
    return top_n_per_group(base, ("season", "season_type", "team_id"), "min", n,
                           tiebreak=("player_id",), position=position)


def suffixed_families(spark: SparkSession, root: str, season: str | None, season_type: str | None,
                      base: DataFrame | None = None) -> DataFrame:
    """Base rows (given or current) inner joined with the four other families, their columns suffixed."""
    frames = [base if base is not None else current_rows(spark, root, BASE, season, season_type)]
    for table, suffix in FAMILIES.items():
        fam = current_rows(spark, root, table, season, season_type)
        frames.append(suffix_columns(fam, suffix, keep=PLAYER_KEY))
    return join_families(frames, PLAYER_KEY)


def _rate_name(c: str) -> str:
    for suffix in ("_misc", "_advanced"):
        if c.endswith(suffix):
            return c[: -len(suffix)] + "_avg"
    return f"{c}_avg"


def wide_table(spark: SparkSession, root: str, season: str | None = SEASON,
               season_type: str | None = REGULAR) -> DataFrame:
    """Top-ten Base rows joined with all families, plus per-game rates ``<stat>_avg`` over Base ``gp``."""
    base = top_minutes(current_rows(spark, root, BASE, season, season_type))
    wide = suffixed_families(spark, root, season, season_type, base)
    return wide.withColumns({_rate_name(c): guarded_rate(nan_to_null(c), "gp") for c in WIDE_RATES})


WIDE_OUTPUT = ("player_id", "team_id", "gp", "min", *[_rate_name(c) for c in WIDE_RATES])


def wide_player_table(spark: SparkSession, root: str, season: str = SEASON,
                      season_type: str = REGULAR, store: str | None = None) -> DataFrame:
    """The wide player-season table, stored partitioned by season and type."""
    wide = wide_table(spark, root, season, season_type)
    path = f"{store or dataset_store(spark, root)}/wide/player_season"
    stored = write_and_reload(spark, wide, path, partition_by=GROUP)
    return stored.where((F.col("season") == season) & (F.col("season_type") == season_type)).select(*WIDE_OUTPUT)


def wide_table_export(spark: SparkSession, root: str, season: str = SEASON,
                      season_type: str = REGULAR, store: str | None = None) -> DataFrame:
    """Headed CSV export of the wide table, one folder per season and type; returns the rows read back."""
    wide = wide_table(spark, root, season, season_type)
    export = wide.select(*GROUP, "player_id", "player_name", "team_id", "team_abbreviation", "gp", "min",
                         *[_rate_name(c) for c in WIDE_RATES])
    path = f"{store or dataset_store(spark, root)}/exports/wide_player_table"
    csv_sink(export, path, partition_by=GROUP)
    schema = export.drop(*GROUP).schema
    back = csv_scan(spark, f"{path}/season={season}/season_type={season_type}", schema)
    return back.select("player_id", "player_name", "team_id", "pts_avg")


def top_minutes_per_team(spark: SparkSession, root: str) -> DataFrame:
    """The ten players with most total minutes in each team season, with their position."""
    base = current_rows(spark, root, BASE, cols=("min",))
    top = top_minutes(base, position="position")
    return top.select("season", "season_type", "team_id", "player_id", "min",
                      F.col("position").cast("int"))


PER_GAME_BASE = ("min", "fgm", "fg3m", "ftm", "oreb", "dreb", "ast", "tov", "stl", "blk", "pf", "pfd", "pts", "reb")
PER_GAME_MISC = ("pts_paint", "opp_pts_paint")


def per_game_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-game rates of season totals, with a zero guard, for every current Base row."""
    base = current_rows(spark, root, BASE, cols=("gp", *PER_GAME_BASE))
    misc = current_rows(spark, root, "player_misc", cols=PER_GAME_MISC).drop("loaded_at")
    joined = base.join(misc, list(PLAYER_KEY), "left")
    return joined.select(*PLAYER_KEY, *[guarded_rate(nan_to_null(c), "gp").alias(f"{c}_avg")
                                        for c in (*PER_GAME_BASE, *PER_GAME_MISC)])


def suffixed_family_join(spark: SparkSession, root: str, season: str = SEASON,
                         season_type: str = REGULAR) -> DataFrame:
    """All five families in one wide row per player and team, other families' columns suffixed."""
    wide = suffixed_families(spark, root, season, season_type)
    shown = ["player_id", "team_id", "min", "min_usage", "min_misc", "usg_pct_usage", "usg_pct_advanced",
             "blk", "blk_misc", "pct_pts_3pt_scoring"]
    rest = [c for c in wide.columns if c not in shown]
    return wide.select(*shown, *rest)


def dataset_summary(spark: SparkSession, root: str, season: str = SEASON,
                    season_type: str = REGULAR) -> DataFrame:
    """Rows, distinct teams, feature count and exact median of each weighted rate of the wide table."""
    wide = wide_table(spark, root, season, season_type)
    return summarize(wide, "team_id", [f"{s}_avg" for s in WEIGHTED_STATS])


def top_ten_rates(spark: SparkSession, root: str, season: str = SEASON,
                  season_type: str = REGULAR) -> DataFrame:
    """Per-game rates of the eleven weighted statistics for the top-ten players, gaps filled with 0."""
    base = current_rows(spark, root, BASE, season, season_type, cols=("gp", "min", *WEIGHTED_STATS))
    top = top_minutes(base)
    return top.select(*IDS, *[zero_fill(guarded_rate(nan_to_null(s), "gp")).alias(s) for s in WEIGHTED_STATS])


def scaled_rates(spark: SparkSession, root: str, season: str = SEASON,
                 season_type: str = REGULAR) -> DataFrame:
    """The top-ten rates min-max scaled over the kept rows, as ``<stat>_s``."""
    rates = top_ten_rates(spark, root, season, season_type)
    scaled = minmax_scale(rates, WEIGHTED_STATS)
    return scaled.select(*IDS, *[F.col(s).alias(f"{s}_s") for s in WEIGHTED_STATS])


def usage_minmax_scaled(spark: SparkSession, root: str, season: str = SEASON,
                        season_type: str = REGULAR) -> DataFrame:
    """Min-max scaled per-game rates of the top-ten players, each in [0, 1]."""
    return scaled_rates(spark, root, season, season_type)


def scaled_weighted_rates(spark: SparkSession, root: str, season: str = SEASON,
                          season_type: str = REGULAR) -> DataFrame:
    """Scaled rates times the importance weights: the clustering space of the rate study."""
    scaled = scaled_rates(spark, root, season, season_type)
    weighted = weight_features(scaled, {f"{s}_s": STAT_WEIGHTS[s] for s in WEIGHTED_STATS}, suffix="_w")
    return weighted


def feature_box_stats(spark: SparkSession, root: str, season: str = SEASON,
                      season_type: str = REGULAR) -> DataFrame:
    """Box-plot numbers of each scaled per-game rate."""
    scaled = scaled_rates(spark, root, season, season_type)
    return box_stats(scaled, [f"{s}_s" for s in WEIGHTED_STATS]).select(
        F.regexp_replace("feature", "_s$", "").alias("feature"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def raw_weighted_box_stats(spark: SparkSession, root: str, season: str = SEASON,
                           season_type: str = REGULAR) -> DataFrame:
    """Box-plot numbers of each per-game rate before scaling, and after scaling and weighting."""
    raw = box_stats(top_ten_rates(spark, root, season, season_type), WEIGHTED_STATS)
    weighted = box_stats(scaled_weighted_rates(spark, root, season, season_type), [f"{s}_s_w" for s in WEIGHTED_STATS])
    return raw.withColumn("stage", F.lit("raw")).unionByName(weighted.withColumn("stage", F.lit("weighted"))).select(
        "stage", F.regexp_replace("feature", "_s_w$", "").alias("feature"), "q1", "median", "q3", "whisker_low",
        "whisker_high", "outliers")


def weighted_usage_features(spark: SparkSession, root: str, season: str = SEASON,
                            season_type: str = REGULAR) -> DataFrame:
    """Each usage share, gaps filled with 0, times its fixed importance weight."""
    usage = current_rows(spark, root, "player_usage", season, season_type, cols=tuple(USAGE_WEIGHTS))
    filled = fill_zero(usage, list(USAGE_WEIGHTS))
    weighted = weight_features(filled, USAGE_WEIGHTS, suffix="_w")
    return weighted.select(*IDS, *[f"{c}_w" for c in USAGE_WEIGHTS])


def mixed_features(spark: SparkSession, root: str, season: str = SEASON,
                   season_type: str = REGULAR) -> DataFrame:
    """The 21 mixed features before scaling: shares as delivered (NaN as NULL), opponent points per game."""
    usage = current_rows(spark, root, "player_usage", season, season_type, cols=MIXED_USAGE)
    scoring = current_rows(spark, root, "player_scoring", season, season_type, cols=MIXED_SCORING)
    advanced = current_rows(spark, root, "player_advanced", season, season_type, cols=MIXED_ADVANCED)
    misc = current_rows(spark, root, "player_misc", season, season_type, cols=("gp", *MIXED_OPPONENT))
    frames = [usage.select(*PLAYER_KEY, *MIXED_USAGE), scoring.select(*PLAYER_KEY, *MIXED_SCORING),
              advanced.select(*PLAYER_KEY, *MIXED_ADVANCED),
              misc.select(*PLAYER_KEY, *[plain_rate(nan_to_null(c), "gp").alias(c) for c in MIXED_OPPONENT])]
    joined = join_families(frames, PLAYER_KEY)
    return joined.select(*IDS, *[nan_to_null(c).alias(c) for c in MIXED_FEATURES])


MIXED_SHOWN = ("pct_fgm", "pct_ast", "pct_pts_3pt", "usg_pct", *MIXED_OPPONENT)


def mixed_features_partly_scaled(spark: SparkSession, root: str, season: str = SEASON,
                                 season_type: str = REGULAR) -> DataFrame:
    """The 21 mixed features with only the opponent-point rates min-max scaled, then gaps filled."""
    raw = mixed_features(spark, root, season, season_type)
    out = minmax_scale_subset(raw, MIXED_OPPONENT, MIXED_FEATURES)
    return out.select(*IDS, *MIXED_SHOWN, *[c for c in MIXED_FEATURES if c not in MIXED_SHOWN])
