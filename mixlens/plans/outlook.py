"""From one season to the next: do a team's player types foretell its wins, and do both change together?

Both studies pair each team's regular season with its next one.  A team-season is one row of ten archetype minutes and the
wins, so the pairs are reduced to moment matrices, one per season, and the fits read only those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.columns import season_start_year
from mixlens.operators.moments import grouped_gram
from mixlens.operators.regression import CONST, moments, moments_from_gram, ols_from_moments
from mixlens.plans.archetypes import EXPOSURE_COLUMNS, exposure_matrix, labelled_usage
from mixlens.plans.common import team_outcomes
from mixlens.presets import REGULAR
from mixlens.sources.store import materialized


def season_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each team's season and its next one: ``season`` (the later), ``wins``, ``minutes``, ``next_wins``, ``next_minutes``.

    Minutes are arrays in the order of ``EXPOSURE_COLUMNS``.  Seasons without wins, and pairs with a season between them, are
    left out.
    """
    exposure = exposure_matrix(labelled_usage(spark, root, None, REGULAR), by=("season", "team_id"))
    wins = team_outcomes(spark, root, season_type=REGULAR).where("w is not null").select("season", "team_id", "w")
    seasons = materialized(exposure.join(wins, ["season", "team_id"]).select(
        "season", season_start_year("season").alias("year"), "team_id", F.col("w").cast("double").alias("wins"),
        F.array(*EXPOSURE_COLUMNS).alias("minutes")), "team-seasons")
    later = seasons.select("season", (F.col("year") - 1).alias("year"), "team_id", F.col("wins").alias("next_wins"),
                           F.col("minutes").alias("next_minutes"))
    return seasons.drop("season").join(later, ["team_id", "year"])


def win_change_study(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of the change in wins on the changes in archetype minutes, over all teams and pairs of seasons."""
    changes = season_pairs(spark, root).select(
        (F.col("next_wins") - F.col("wins")).alias("change"),
        *[(F.col("next_minutes")[i] - F.col("minutes")[i]).alias(c) for i, c in enumerate(EXPOSURE_COLUMNS)])
    fit = ols_from_moments(moments(changes, EXPOSURE_COLUMNS, "change"), EXPOSURE_COLUMNS)
    inferred = fit.df_resid > 0
    rows = [(t, fit.coef[t], *[v[t] if inferred else None for v in (fit.std_err, fit.t, fit.p)], fit.n) for t in fit.terms]
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t double, p double, n bigint")


def win_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error of forecasting a season's wins from the season before, fitted on earlier pairs only, season by season.

    ``repeat_rmse`` is the error of expecting the same wins again.  ``forecast_rmse`` is null until the earlier pairs determine
    every coefficient.
    """
    features = ["wins", *EXPOSURE_COLUMNS]
    pairs = materialized(season_pairs(spark, root).select(
        "season", "wins", *[F.col("minutes")[i].alias(c) for i, c in enumerate(EXPOSURE_COLUMNS)], "next_wins"), "season-pairs")
    columns = [*features, "next_wins"]
    n, sums, cross = 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    models = []
    for (season,), own in sorted(grouped_gram(pairs, columns, ["season"]).items()):
        fit = ols_from_moments(moments_from_gram(columns, n, sums, cross), features)
        known = n > len(features) and fit.rank == len(fit.terms)
        models.append((season, n, [fit.coef[t] for t in (CONST, *features)] if known else None))
        n, sums, cross = n + own[0], sums + own[1], cross + own[2]
    fitted = spark.createDataFrame(models, "season string, train_pairs bigint, coef array<double>")
    forecast = F.col("coef")[0]
    for i, name in enumerate(features, 1):
        forecast = forecast + F.col("coef")[i] * F.col(name)
    error = lambda guess: F.sqrt(F.avg((F.col("next_wins") - guess) ** 2))
    # One row per season: a table that does not grow with the teams.
    return pairs.join(F.broadcast(fitted), "season").groupBy("season", "train_pairs").agg(
        F.count(F.lit(1)).alias("test_pairs"), error(forecast).alias("forecast_rmse"), error(F.col("wins")).alias("repeat_rmse"))
