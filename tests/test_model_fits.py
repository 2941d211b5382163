"""Least squares on singular designs, and what the stores and exports keep.  All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlens.functions.stats import betainc
from mixlens.operators.moments import covariance_from_gram
from mixlens.operators.profile import exact_quantiles
from mixlens.operators.regression import moments, ols_from_moments
from mixlens.plans import curation, playtypes
from mixlens.sources.store import csv_sink, dataset_store, write_and_reload
from mixlens.sources.tables import csv_scan


@pytest.mark.parametrize("rows, summed", [(4, False), (30, True), (30, False)])
@pytest.mark.parametrize("intercept", [True, False])
def test_least_squares_equals_the_pseudo_inverse(spark, rows, summed, intercept):
    random = np.random.default_rng(rows)
    x = random.uniform(0, 20, (rows, 6))
    if summed:
        x[:, 5] = x[:, 0] + x[:, 1]
    y = random.uniform(90, 120, rows)
    names = [f"x{i}" for i in range(6)]
    frame = spark.createDataFrame([tuple(map(float, (*a, b))) for a, b in zip(x, y)], [*names, "y"])
    fit = ols_from_moments(moments(frame, names, "y"), names, intercept)
    design = np.column_stack([np.ones(rows), x]) if intercept else x
    want = np.linalg.pinv(design, rcond=1e-9) @ y
    assert np.allclose([fit.coef[t] for t in fit.terms], want, atol=1e-5)
    assert fit.rank == np.linalg.matrix_rank(design, tol=1e-6)


def test_variance_does_not_vanish_with_many_rows():
    n, mean, variance = 10**11, 110.0, 16.0
    _, cov = covariance_from_gram(n, np.array([n * mean]), np.array([[n * (variance + mean**2)]]))
    assert cov[0, 0] == pytest.approx(variance, rel=1e-6)


def test_incomplete_beta_at_known_points():
    assert betainc(2, 3, 0.4) == pytest.approx(0.5248, abs=1e-12)
    assert betainc(0.5, 0.5, 0.5) == pytest.approx(0.5, abs=1e-12)
    assert betainc(1, 7, 0.2) == pytest.approx(1 - 0.8**7, abs=1e-12)
    assert betainc(5000, 5000, 0.5) == pytest.approx(0.5, abs=1e-10)


def test_columns_without_values_keep_a_null_quantile(spark):
    frame = spark.createDataFrame([(1, 1.0, None), (1, 3.0, None)], "g int, a double, b double")
    got = {r.feature: (r.threshold, r.n) for r in exact_quantiles(frame, ["a", "b"], [0.5], ["g"]).collect()}
    assert got == {"a": (2.0, 2), "b": (None, 0)}


def test_a_rebuild_replaces_every_partition(spark, tmp_path):
    frame = spark.createDataFrame([("old", 1), ("new", 2)], "season string, v int")
    write_and_reload(spark, frame, str(tmp_path / "t"), ("season",))
    again = write_and_reload(spark, frame.where("season = 'new'"), str(tmp_path / "t"), ("season",))
    assert [tuple(r) for r in again.collect()] == [("new", 2)]


def test_text_survives_the_export(spark, tmp_path):
    names = ["  outer spaces ", 'a "quoted", name', "plain", "comma, name"]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    csv_sink(frame, str(tmp_path / "c"))
    back = csv_scan(spark, str(tmp_path / "c"), frame.schema)
    assert [r.name for r in back.orderBy("id").collect()] == names


def test_rating_models_store_their_sections(spark, small):
    coefficients = playtypes.defense_playtype_model(spark, small)
    base = f"{dataset_store(spark, small)}/studies"
    stored = spark.read.parquet(f"{base}/coefficients").where(F.col("run").startswith("def_rating/"))
    assert stored.count() == coefficients.count() > 0
    for section in ("fit_stats", "predictions"):
        assert spark.read.parquet(f"{base}/{section}").where(F.col("run").startswith("def_rating/")).count() > 0


def test_deliveries_in_a_file_or_a_folder_give_the_current_rows(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/player_seasons.parquet")
    folder = tmp_path / "parts"
    feed.repartition(3).write.parquet(str(folder / "player_seasons.parquet"))
    want = curation.player_rows_latest(spark, small).count()
    assert curation.feed_upsert_latest(spark, str(folder), str(tmp_path / "a")).count() == want
    assert curation.feed_upsert_latest(spark, small, str(tmp_path / "b")).count() == want
