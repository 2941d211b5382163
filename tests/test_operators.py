"""Operators on small rows built here, against hand-worked values and brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlens.functions.columns import guarded_rate, round_half_even
from mixlens.functions.stats import f_upper_p, t_two_sided_p
from mixlens.operators.dedup import delivery_report, latest_rows
from mixlens.operators.profile import (box_stats, correlation_matrix, gaussian_density, histogram,
                                       quantile_thresholds)
from mixlens.operators.regression import backward_eliminate, moments, ols_from_moments
from mixlens.operators.relational import rank_min, top_n_per_group
from mixlens.operators.rules import collapse_labels, threshold_labels
from mixlens.presets import ARCHETYPE_COMBOS


def test_guarded_rate(spark):
    df = spark.createDataFrame([(10.0, 4), (10.0, 0), (10.0, None), (None, 4)], "x double, gp long")
    got = [r[0] for r in df.select(guarded_rate("x", "gp")).collect()]
    assert got == [2.5, 0.0, 0.0, None]


def test_quantile_linear_interpolation_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    row = quantile_thresholds(df, ["v"], 0.75).first()
    assert row["threshold"] == 3.25 and row["n"] == 4


def test_threshold_labels_and_combinations(spark):
    rules = [("Shooter", ["a"]), ("Slasher", ["b"]), ("Defensive", ["c"]), ("Rebounder/Big", ["d"]),
             ("Playmaker", ["e"])]
    # Thresholds are all 1; NaN and NULL are never high, a value equal to the threshold is.
    rows = [(1, 1.0, 1.0, 1.0, 1.0, 1.0), (2, 0.0, 0.0, 1.0, 0.0, 1.0), (3, 1.0, 0.0, 1.0, 0.0, 1.0),
            (4, float("nan"), None, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, e double")
    df = df.select("*", *[F.lit(1.0).alias(f"t_{c}") for c in "abcde"])
    labelled = collapse_labels(threshold_labels(df, rules, {c: f"t_{c}" for c in "abcde"}, "Other"),
                               ARCHETYPE_COMBOS)
    got = {r["id"]: (r["labels"], r["archetype"]) for r in labelled.collect()}
    assert got[1][1] == "Offensive"
    assert got[2] == (["Defensive", "Playmaker"], "Defensive")
    assert got[3][1] == "Offensive Playmaker"
    assert got[4] == (["Other"], "Other")


def test_rank_min_ties_share_lowest_rank_and_nulls_take_no_place(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 7.0), (3, 7.0), (4, 5.0), (5, None)], "id long, v double")
    got = {r["id"]: r["r"] for r in rank_min(df, [("v", True, "r")]).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: None}


@pytest.mark.parametrize("odd", [[], [float("nan")], [float("inf"), float("-inf"), float("nan")]])
def test_rank_min_equals_a_window_in_every_group(spark, odd):
    rows = [(i, None if i % 5 == 0 else f"g{i % 3}", None if i % 11 == 0 else float(i * 37 % 50), float(i % 7)) for i in range(200)]
    rows += [(200 + i, "g1", v, v) for i, v in enumerate(odd * 2)]
    df = spark.createDataFrame(rows, "id long, g string, a double, b double")
    got = rank_min(df, [("a", True, "ra"), ("b", False, "rb")], by=["g"], ranges=8)
    want = df.selectExpr("*", "if(a is null, null, rank() over (partition by g, a is null order by a desc)) ra",
                         "rank() over (partition by g order by b) rb")
    pick = lambda frame: {r.id: (r.ra, r.rb) for r in frame.collect()}
    assert got.count() == len(rows) and pick(got) == pick(want)


def test_top_n_ties_go_to_lower_key(spark):
    rows = [(1, i, 10.0 if i < 12 else 5.0) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "g long, k long, v double")
    kept = sorted(r["k"] for r in top_n_per_group(df, ["g"], "v", 10, ["k"]).collect())
    assert kept == list(range(1, 11))


def test_latest_rows_and_delivery_report(spark):
    # Key 1 delivered twice identically and once revised later; key 2 once, late in the year.
    rows = [("2019-20", 1, 1.0, "2020-01-01 00:00:00"), ("2019-20", 1, 1.0, "2020-01-01 00:00:00"),
            ("2019-20", 1, 2.0, "2020-02-01 00:00:00"), ("2019-20", 2, float("nan"), "2020-11-01 00:00:00")]
    df = spark.createDataFrame(rows, "season string, k long, v double, loaded_at string").withColumn(
        "loaded_at", F.to_timestamp_ntz("loaded_at"))
    cur = {r["k"]: r["v"] for r in latest_rows(df, ["season", "k"]).collect()}
    assert cur[1] == 2.0 and math.isnan(cur[2])
    rep = delivery_report(df, ["season", "k"]).first()
    assert (rep["rows_in"], rep["keys"], rep["redelivered"], rep["superseded"], rep["late"]) == (4, 2, 1, 1, 1)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "a double, c double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "c", "b"]).collect()}
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1])
    assert got[("a", "b")] == got[("b", "a")]


def test_box_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "v double")
    r = box_stats(df, ["v"]).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"]) == (2, 3, 4, 1, 4, 1)


def test_histogram_last_bin_is_closed(spark):
    df = spark.createDataFrame([(float(i),) for i in range(16)], "v double")
    counts = [r["count"] for r in histogram(df, "v", 15).orderBy("bin").collect()]
    assert counts == [1] * 14 + [2]


def test_gaussian_density_against_numpy(spark):
    vals = [0.0, 1.0, 1.5, 4.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = gaussian_density(df, "v", 5).orderBy("point").collect()
    x = np.array(vals)
    h = x.std(ddof=1) * len(x) ** -0.2
    for r in got:
        want = np.mean(np.exp(-((r["x"] - x) / h) ** 2 / 2)) / (h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want)
    assert got[0]["x"] == 0.0 and got[-1]["x"] == 4.0


def test_binned_density_equals_the_sum_over_all_values(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(size=4000), rng.normal(loc=9, scale=0.2, size=500), [30.0]])
    got = gaussian_density(spark.createDataFrame([(float(v),) for v in x], "v double"), "v").orderBy("point").collect()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    want = np.exp(-((grid[:, None] - x) / h) ** 2 / 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in got], want, rtol=1e-9, atol=1e-13 * want.max())


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [float(np.round(0.125 * 100) / 100), float(np.round(1.015 * 100) / 100),
                   float(np.round(2.675 * 100) / 100)]


def test_ols_hand_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "x double, y double")
    fit = ols_from_moments(moments(df, ["x"], "y"), ["x"], intercept=True)
    assert fit.coef["const"] == pytest.approx(0.5) and fit.coef["x"] == pytest.approx(0.8)
    assert fit.p["x"] == pytest.approx(0.2)
    full, reduced = backward_eliminate(moments(df, ["x"], "y"), ["x"], intercept=True)
    assert reduced.terms == ["const"] and reduced.coef["const"] == pytest.approx(2.5)


def test_ols_against_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 3))
    y = 2 + x @ np.array([1.0, -0.5, 0.0]) + rng.normal(scale=0.3, size=40)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, y double")
    fit = ols_from_moments(moments(df, ["a", "b", "c"], "y"), ["a", "b", "c"], intercept=True)
    design = np.column_stack([np.ones(40), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    s2 = resid @ resid / (40 - 4)
    se = np.sqrt(s2 * np.diag(np.linalg.inv(design.T @ design)))
    for j, t in enumerate(["const", "a", "b", "c"]):
        assert fit.coef[t] == pytest.approx(beta[j], rel=1e-9, abs=1e-9)
        assert fit.std_err[t] == pytest.approx(se[j], rel=1e-7)
    # Through the origin.
    fit0 = ols_from_moments(moments(df, ["a", "b"], "y"), ["a", "b"], intercept=False)
    beta0, *_ = np.linalg.lstsq(x[:, :2], y, rcond=None)
    assert fit0.coef["a"] == pytest.approx(beta0[0]) and fit0.coef["b"] == pytest.approx(beta0[1])


def test_singular_design_uses_pseudo_inverse(spark):
    # Column z is all zero: an empty slice.  Its term is undefined and dropped first.
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (2.0, 0.0, 3.0), (3.0, 0.0, 2.0), (4.0, 0.0, 4.0)],
                               "x double, z double, y double")
    m = moments(df, ["x", "z"], "y")
    fit = ols_from_moments(m, ["x", "z"], intercept=True)
    assert fit.rank == 2 and fit.coef["z"] == pytest.approx(0.0) and fit.p["z"] is None
    assert fit.coef["x"] == pytest.approx(0.8)
    full, reduced = backward_eliminate(m, ["x", "z"], intercept=True)
    assert "z" not in reduced.terms


def test_tail_probabilities():
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(2.0, 1) == pytest.approx(1 - 2 * math.atan(2) / math.pi)
    assert f_upper_p(32 / 9, 1, 2) == pytest.approx(0.2)
    assert f_upper_p(1.5, 2, 10) == pytest.approx((1 + 2 * 1.5 / 10) ** (-5))


def _brute_silhouette(x, lab):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(n)
    for i in range(n):
        own = lab == lab[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = (b - a) / max(a, b) if max(a, b) > 0 else 0.0
    return s


def test_bounded_exact_quantiles_equal_percentile(spark, odd):
    from pyspark.sql import functions as F

    from mixlens.functions.columns import nan_to_null
    from mixlens.operators.profile import exact_quantiles
    from mixlens.plans.archetypes import RULE_SHARES, usage_rows

    usage = usage_rows(spark, odd, None, None)
    by = ["season", "season_type"]
    wide = usage.groupBy(*by).agg(*[F.percentile(nan_to_null(c), [0.25, 0.75]).alias(c) for c in RULE_SHARES]).collect()
    bounded = exact_quantiles(usage, RULE_SHARES, [0.25, 0.75], by)
    key = lambda r: (r["season"], r["season_type"], r["feature"], r["q"])
    want = {(r["season"], r["season_type"], c, q): r[c][i] if r[c] else None
            for r in wide for c in RULE_SHARES for i, q in enumerate((0.25, 0.75))}
    got = {key(r): r["threshold"] for r in bounded.collect()}
    assert want.keys() == got.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or got[k] == pytest.approx(v, abs=1e-12)


def test_bounded_quantiles_with_heavy_ties(spark):
    from mixlens.operators.profile import exact_quantiles

    # Most values repeat one number; the order statistics sit at the edge of the bracket.
    df = spark.createDataFrame([(0.0,)] * 50 + [(1.0,)] * 3 + [(2.0,)], "a double")
    got = {r["q"]: r["threshold"] for r in exact_quantiles(df, ["a"], [0.5, 0.99, 1.0]).collect()}
    values = np.array([0.0] * 50 + [1.0] * 3 + [2.0])
    for q, v in got.items():
        assert v == pytest.approx(float(np.quantile(values, q)))
