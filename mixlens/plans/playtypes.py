"""Play-type mix of teams and how it explains their ratings.

Slices of the play-type feed (team, season, type, play type, side) are
normalised to a category key, resolved to their latest delivery and pivoted
into a team by category share matrix in percent.  Joined to the team's
ratings it is the design of three least-squares models (offensive rating on
the offensive shares, defensive on the defensive ones, net rating on all
twenty), each fitted with an intercept and reduced by backward elimination.

The pivot takes the twenty categories as an explicit domain, so it is one
hash aggregation with map-side partials; the fits reduce the design to a
moment matrix in one aggregation.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlens.functions.columns import nan_to_null, to_percent
from mixlens.operators.dedup import latest_rows
from mixlens.operators.profile import calibration_line as calibration, correlation_matrix, gaussian_density
from mixlens.operators.profile import histogram
from mixlens.operators.regression import (LinearFit, backward_eliminate, coefficient_table, complete_rows,
                                          grouped_ols, many_fit_metrics, moments, prediction_table,
                                          with_prediction)
from mixlens.operators.relational import pivot_sum
from mixlens.plans.common import current_rows
from mixlens.presets import GROUP, OFFENSIVE_SHARES, PLAY_TYPES, RATING_TARGETS, REGULAR, SEASON, SIDES
from mixlens.sources.store import dataset_store, load_or_create, result_sink, write_table
from mixlens.sources.tables import read_slice, read_table

CATEGORIES = tuple(f"{p.lower()}_{s.lower()}" for s in SIDES for p in PLAY_TYPES)
TARGET_FEATURES = dict(RATING_TARGETS)


def latest_slices(spark: SparkSession, root: str, measures: tuple[str, ...], season: str | None = None,
                  season_type: str | None = None) -> DataFrame:
    """Latest row per (season, type, team, category) with the ``measures``."""
    raw = read_slice(spark, root, "team_playtypes", season=season, season_type=season_type)
    keyed = raw.select(*GROUP, "team_id", F.concat_ws("_", F.lower(F.trim("play_type")),
                                                      F.lower("type_grouping")).alias("category"),
                       *measures, "loaded_at")
    return latest_rows(keyed, (*GROUP, "team_id", "category"))


def slice_rows(spark: SparkSession, root: str, season: str | None = None,
               season_type: str | None = None) -> DataFrame:
    """Latest row per (season, type, team, category) with ``share = 100 * poss_pct``."""
    latest = latest_slices(spark, root, ("poss_pct", "poss", "ppp"), season, season_type)
    return latest.withColumn("share", to_percent("poss_pct"))


def share_matrix(slices: DataFrame, by: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """One row per team, one column per category; a missing slice or NULL share gives 0."""
    return pivot_sum(slices, by, "category", "share", CATEGORIES, fill=0.0, agg="max")


def share_design(spark: SparkSession, root: str, season: str = SEASON, season_type: str = REGULAR,
                 ratings: tuple[str, ...] = ("off_rating", "def_rating", "net_rating", "w")) -> DataFrame:
    """Share matrix of a season and type left joined with the team's current ratings and wins."""
    matrix = share_matrix(slice_rows(spark, root, season, season_type))
    outcome = current_rows(spark, root, "team_seasons", season, season_type, cols=ratings)
    return matrix.join(outcome.select("team_id", *ratings), "team_id", "left")


def fit_rating_model(design: DataFrame, target: str, features: tuple[str, ...]) -> tuple[LinearFit, LinearFit]:
    """Full and backward-eliminated least squares with intercept of ``target`` on ``features``."""
    mom = moments(design, features, target)
    return backward_eliminate(mom, features, intercept=True, alpha=0.05)


def _stats_rows(design: DataFrame, models: list[tuple[str, str, LinearFit]]) -> list[dict]:
    """Fit statistics of ``(target, model, fit)`` triples, all from one aggregation."""
    metrics = many_fit_metrics(design, [(target, fit) for target, _, fit in models])
    return [{"target": target, "model": model, **m} for (target, model, _), m in zip(models, metrics)]


STATS_SCHEMA = ("target string, model string, n bigint, terms bigint, r2 double, adj_r2 double, "
                "mae double, mse double, f double, f_p double")


def _stats_frame(spark, rows: list[dict]) -> DataFrame:
    cols = ["target", "model", "n", "terms", "r2", "adj_r2", "mae", "mse", "f", "f_p"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], STATS_SCHEMA)


def _model(spark: SparkSession, root: str, target: str, season: str, season_type: str) -> DataFrame:
    """The coefficients of one rating's model; they and its fit statistics and predictions are stored."""
    design = share_design(spark, root, season, season_type).persist()
    sections = _study_sections(spark, design, target)
    sections.pop("_fits")
    result_sink(spark, sections, f"{dataset_store(spark, root)}/studies", f"{target}/{season_type}/{season}").collect()
    design.unpersist()
    return sections["coefficients"]


# Queries -------------------------------------------------------------------


def playtype_slice_long(spark: SparkSession, root: str) -> DataFrame:
    """One current row per team, season, type and category, shares in percent."""
    return slice_rows(spark, root).select(*GROUP, "team_id", "category", "share", "poss", "ppp")


def playtype_share_matrix(spark: SparkSession, root: str, season: str = SEASON,
                          season_type: str = REGULAR) -> DataFrame:
    """Team by play-type matrix of possession shares in percent, zero where a slice is missing."""
    return share_matrix(slice_rows(spark, root, season, season_type)).select("team_id", *CATEGORIES)


def playtype_team_universe(spark: SparkSession, root: str) -> DataFrame:
    """Teams present in any slice per season and type, and how many of the twenty slices each lacks."""
    raw = read_slice(spark, root, "team_playtypes").select(
        *GROUP, "team_id", F.concat_ws("_", F.lower(F.trim("play_type")), F.lower("type_grouping")).alias("category"))
    per_team = raw.groupBy(*GROUP, "team_id").agg(F.count_distinct("category").cast("bigint").alias("slices"))
    return per_team.withColumn("missing", (F.lit(len(CATEGORIES)) - F.col("slices")).cast("bigint"))


def playtype_matrix_with_ratings(spark: SparkSession, root: str, season: str = SEASON,
                                 season_type: str = REGULAR) -> DataFrame:
    """Each team's share row with its ratings and wins, keeping teams without ratings."""
    design = share_design(spark, root, season, season_type)
    return design.select("team_id", "off_rating", "def_rating", "net_rating", "w",
                         *[c for c in CATEGORIES])


def offense_playtype_model(spark: SparkSession, root: str, season: str = SEASON,
                           season_type: str = REGULAR) -> DataFrame:
    """Offensive rating on the ten offensive shares: full fit and backward elimination at 0.05."""
    return _model(spark, root, "off_rating", season, season_type)


def defense_playtype_model(spark: SparkSession, root: str, season: str = SEASON,
                           season_type: str = REGULAR) -> DataFrame:
    """Defensive rating on the ten defensive shares: full fit and backward elimination at 0.05."""
    return _model(spark, root, "def_rating", season, season_type)


def net_playtype_model(spark: SparkSession, root: str, season: str = SEASON,
                       season_type: str = REGULAR) -> DataFrame:
    """Net rating on all twenty shares: full fit and backward elimination at 0.05."""
    return _model(spark, root, "net_rating", season, season_type)


def playtype_model_fit_stats(spark: SparkSession, root: str, season: str = SEASON,
                             season_type: str = REGULAR) -> DataFrame:
    """n, terms, R^2, adjusted R^2, MAE, MSE, F and its p for the full and reduced rating models."""
    design = share_design(spark, root, season, season_type).persist()
    models = []
    for target, features in RATING_TARGETS:
        full, reduced = fit_rating_model(design, target, features)
        models += [(target, "full", full), (target, "reduced", reduced)]
    rows = _stats_rows(design, models)
    design.unpersist()
    return _stats_frame(spark, rows)


def _offense_predictions(design: DataFrame, fit: LinearFit) -> DataFrame:
    rows = complete_rows(design, fit.features, "off_rating")
    return prediction_table(with_prediction(rows, fit, "off_rating"), ("team_id",), "off_rating", "fitted")


def playtype_predictions(spark: SparkSession, root: str, season: str = SEASON,
                         season_type: str = REGULAR) -> DataFrame:
    """Per-team fitted offensive rating (rounded half to even) and residual of the reduced model."""
    design = share_design(spark, root, season, season_type)
    _, reduced = fit_rating_model(design, "off_rating", OFFENSIVE_SHARES)
    return _offense_predictions(design, reduced)


def _full_offense_residuals(spark, root, season, season_type) -> DataFrame:
    design = share_design(spark, root, season, season_type)
    full, _ = fit_rating_model(design, "off_rating", OFFENSIVE_SHARES)
    rows = complete_rows(design, full.features, "off_rating")
    return with_prediction(rows, full, "off_rating")


def residual_histogram(spark: SparkSession, root: str, season: str = SEASON,
                       season_type: str = REGULAR) -> DataFrame:
    """Fifteen-bin histogram of the full offensive model's residuals."""
    return histogram(_full_offense_residuals(spark, root, season, season_type), "residual", 15)


def residual_density(spark: SparkSession, root: str, season: str = SEASON,
                     season_type: str = REGULAR) -> DataFrame:
    """Gaussian kernel density of the full offensive model's residuals on 200 points."""
    return gaussian_density(_full_offense_residuals(spark, root, season, season_type), "residual", 200)


def calibration_line(spark: SparkSession, root: str, season: str = SEASON,
                     season_type: str = REGULAR) -> DataFrame:
    """Line of fitted on actual offensive rating, and the ends of the identity line."""
    pred = _full_offense_residuals(spark, root, season, season_type)
    return calibration(pred, "off_rating", "fitted")


def offense_model_by_season(spark: SparkSession, root: str) -> DataFrame:
    """The full offensive-rating model fitted separately for every season and type."""
    matrix = share_matrix(slice_rows(spark, root), by=(*GROUP, "team_id"))
    ratings = current_rows(spark, root, "team_seasons", cols=("off_rating",))
    design = matrix.join(ratings.select(*GROUP, "team_id", "off_rating"), [*GROUP, "team_id"], "inner")
    return grouped_ols(design, GROUP, OFFENSIVE_SHARES, "off_rating", intercept=True)


def stored_share_matrix(spark: SparkSession, root: str, season: str = SEASON, season_type: str = REGULAR,
                        store: str | None = None) -> DataFrame:
    """The stored long share matrix if a complete copy exists, else built, stored and returned."""
    path = f"{store or dataset_store(spark, root)}/share_matrix/season={season}/season_type={season_type}"

    def build() -> DataFrame:
        matrix = share_matrix(slice_rows(spark, root, season, season_type))
        return matrix.select("team_id", F.inline(F.array(*[
            F.struct(F.lit(c).alias("category"), F.col(c).alias("share")) for c in CATEGORIES])))

    return load_or_create(spark, path, build).select("team_id", "category", "share")


def _study_sections(spark, design: DataFrame, target: str) -> dict[str, DataFrame]:
    features = TARGET_FEATURES[target]
    full, reduced = fit_rating_model(design, target, features)
    coefs = coefficient_table(spark, [("full", full), ("reduced", reduced)])
    stats = _stats_frame(spark, _stats_rows(design, [(target, "full", full), (target, "reduced", reduced)]))
    rows = complete_rows(design, reduced.features, target)
    preds = prediction_table(with_prediction(rows, reduced, target), ("team_id",), target, "fitted")
    return {"coefficients": coefs, "fit_stats": stats, "predictions": preds,
            "_fits": (full, reduced)}


def study_results_store(spark: SparkSession, root: str, season: str = SEASON, season_type: str = REGULAR,
                        store: str | None = None) -> DataFrame:
    """Store the offensive rating study's sections under its run key; report rows written per section."""
    design = share_design(spark, root, season, season_type).persist()
    sections = _study_sections(spark, design, "off_rating")
    sections.pop("_fits")
    run = f"off_rating/{season_type}/{season}"
    report = result_sink(spark, sections, f"{store or dataset_store(spark, root)}/studies", run)
    out = spark.createDataFrame(report.collect(), "run string, section string, rows bigint")
    design.unpersist()
    return out


def category_mix_study(spark: SparkSession, root: str, season: str = SEASON, season_type: str = REGULAR,
                       store: str | None = None) -> DataFrame:
    """The whole play-type study: stored share matrix, three rating models, diagnostics and correlations.

    The long share matrix is stored once and reused on rerun; each target's
    coefficients, fit statistics, predictions and share correlations are
    stored under the run key ``<target>/<season type>/<season>``.
    """
    base = store or dataset_store(spark, root)
    long = stored_share_matrix(spark, root, season, season_type, base)
    matrix = pivot_sum(long, ("team_id",), "category", "share", CATEGORIES, fill=0.0, agg="max")
    outcome = current_rows(spark, root, "team_seasons", season, season_type,
                           cols=("off_rating", "def_rating", "net_rating"))
    design = matrix.join(outcome.select("team_id", "off_rating", "def_rating", "net_rating"), "team_id", "left")
    design = design.persist()

    def fit_target(item: tuple[str, tuple[str, ...]]) -> tuple[str, dict[str, DataFrame]]:
        target, features = item
        sections = _study_sections(spark, design, target)
        sections["correlations"] = correlation_matrix(
            complete_rows(design, features, target), [*features, target])
        return target, sections

    # The three targets' fits are independent small jobs over the same stored design.
    with ThreadPoolExecutor(max_workers=len(RATING_TARGETS)) as pool:
        fitted = list(pool.map(fit_target, RATING_TARGETS))
    rows, stored = [], {}
    for target, sections in fitted:
        full, reduced = sections.pop("_fits")
        run = f"{target}/{season_type}/{season}"
        for name, frame in sections.items():
            frame = frame.withColumn("run", F.lit(run))
            stored[name] = frame if name not in stored else stored[name].unionByName(frame)
        for model, fit in (("full", full), ("reduced", reduced)):
            rows += [(target, model, term, fit.coef[term], fit.p[term]) for term in fit.terms]
    # One write per section holds the runs of all three targets; only those runs are replaced.
    with ThreadPoolExecutor(max_workers=len(stored)) as pool:
        list(pool.map(lambda item: write_table(item[1], f"{base}/studies/{item[0]}", partition_by=("run",)),
                      stored.items()))
    design.unpersist()
    return spark.createDataFrame(rows, "target string, model string, term string, coef double, p double")


def rating_models_by_season(spark: SparkSession, root: str) -> DataFrame:
    """The full model of each rating on its play-type shares, fitted per season and type.

    One pass builds every season's share matrix; each (target, season, type)
    fit is solved from its own Gram matrix in a grouped pandas function.
    """
    matrix = share_matrix(slice_rows(spark, root), by=(*GROUP, "team_id"))
    ratings = current_rows(spark, root, "team_seasons", cols=("off_rating", "def_rating", "net_rating"))
    design = matrix.join(ratings.select(*GROUP, "team_id", "off_rating", "def_rating", "net_rating"),
                         [*GROUP, "team_id"], "inner")
    fits = []
    for target, features in RATING_TARGETS:
        fits.append(grouped_ols(design, GROUP, features, target, intercept=True)
                    .select(F.lit(target).alias("target"), "*"))
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out


def playtype_points_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each team's gap to its league in points per possession, split into choice of play types and scoring within them.

    Both effects are in points per 100 possessions; over a team's rows of one side they add up to its gap.
    Only league-sized totals are joined back to the teams.
    """
    home = read_table(spark, root, "teams").groupBy("team_id").agg(F.min("league_id").alias("league_id")).where("league_id is not null")
    slices = latest_slices(spark, root, ("poss", "pts")).where(nan_to_null("poss") > 0).join(home, "team_id").select(
        *GROUP, "league_id", "team_id", F.substring_index("category", "_", -1).alias("side"), "category", "poss", "pts")
    league = [*GROUP, "league_id", "side"]
    kinds = slices.groupBy(*league, "category").agg(F.sum("poss").alias("kind_poss"), F.sum("pts").alias("kind_pts"))
    totals = kinds.groupBy(*league).agg(F.sum("kind_poss").alias("all_poss"), F.sum("kind_pts").alias("all_pts"))
    teams = slices.groupBy(*league, "team_id").agg(F.sum("poss").alias("team_poss"))
    rows = teams.join(kinds.join(totals, league), league).join(
        slices.select(*GROUP, "team_id", "category", "poss", "pts"), [*GROUP, "team_id", "category"], "left")
    share = F.coalesce(F.col("poss") / F.col("team_poss"), F.lit(0.0))
    value = F.col("kind_pts") / F.col("kind_poss")
    mix = 100 * (share - F.col("kind_poss") / F.col("all_poss")) * (value - F.col("all_pts") / F.col("all_poss"))
    scoring = F.coalesce(100 * share * (F.col("pts") / F.col("poss") - value), F.lit(0.0))
    return rows.select(*GROUP, "team_id", "category", share.alias("share"), mix.alias("mix_effect"),
                       scoring.alias("scoring_effect"))
