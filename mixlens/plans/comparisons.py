"""Players compared with each other, and explanations of team success compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.operators.comparison import compare_models
from mixlens.operators.features import fill_zero, weight_features
from mixlens.operators.neighbours import nearest_neighbours
from mixlens.operators.relational import top_n_per_group
from mixlens.plans.archetypes import EXPOSURE_COLUMNS, exposure_matrix, labelled_usage
from mixlens.plans.common import current_rows
from mixlens.plans.playtypes import CATEGORIES, share_matrix, slice_rows
from mixlens.plans.teams import PG, team_rates
from mixlens.presets import GROUP, REGULAR, SEASON, USAGE_WEIGHTS

TEAM = (*GROUP, "team_id")


def comparable_players(spark: SparkSession, root: str, season: str = SEASON, season_type: str = REGULAR,
                       k: int = 5) -> DataFrame:
    """The five players whose weighted usage shares are nearest to each player's.

    A player with several teams counts once, by the team with most games.
    """
    usage = current_rows(spark, root, "player_usage", season, season_type, cols=("gp", *USAGE_WEIGHTS))
    players = top_n_per_group(usage, ("player_id",), "gp", 1, tiebreak=("team_id",))
    profile = weight_features(fill_zero(players, list(USAGE_WEIGHTS)), USAGE_WEIGHTS)
    return nearest_neighbours(profile, "player_id", list(USAGE_WEIGHTS), k).select(
        F.col("id").alias("player_id"), "position", F.col("other").alias("other_player_id"), "distance")


def success_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How well archetype minutes, play types and team statistics explain wins, season by season.

    All models of a season and type use the same teams.  Their errors are also given for teams left out.
    """
    minutes = exposure_matrix(labelled_usage(spark, root, None, None), TEAM)
    shares = share_matrix(slice_rows(spark, root), TEAM)
    rates = team_rates(spark, root).where(F.col("w").isNotNull() & F.col(PG[0]).isNotNull())  # no rates without games
    design = rates.join(minutes, list(TEAM)).join(shares, list(TEAM)).persist()
    models = {"none": (), "archetypes": EXPOSURE_COLUMNS, "play_types": CATEGORIES, "team_stats": PG}
    report = compare_models(design, models, "w", GROUP)
    design.unpersist()
    return report
