"""Model queries on the test tables against brute-force NumPy versions of the same definitions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixlens.functions.stats import t_two_sided_p
from mixlens.plans import playtypes
from mixlens.presets import OFFENSIVE_SHARES


def _numpy_ols(x, y, intercept):
    design = np.column_stack([np.ones(len(y)), x]) if intercept else x
    pinv = np.linalg.pinv(design.T @ design)
    beta = pinv @ design.T @ y
    resid = y - design @ beta
    rank = np.linalg.matrix_rank(design)
    df = len(y) - rank
    s2 = resid @ resid / df
    se = np.sqrt(s2 * np.diag(pinv))
    p = [t_two_sided_p(b / s, df) if s > 0 else None for b, s in zip(beta, se)]
    return beta, se, p


def test_offense_model_full_fit_matches_numpy(spark, small):
    design = playtypes.share_design(spark, small).where(F.col("off_rating").isNotNull()).collect()
    x = np.array([[r[c] for c in OFFENSIVE_SHARES] for r in design])
    y = np.array([r["off_rating"] for r in design])
    beta, se, p = _numpy_ols(x, y, True)
    got = {r["term"]: r for r in playtypes.offense_playtype_model(spark, small).where("model = 'full'").collect()}
    for j, term in enumerate(["const", *OFFENSIVE_SHARES]):
        assert got[term]["coef"] == pytest.approx(beta[j], rel=1e-6, abs=1e-6)
        assert got[term]["std_err"] == pytest.approx(se[j], rel=1e-6)
        assert got[term]["p"] == pytest.approx(p[j], rel=1e-6, abs=1e-9)


def test_reduced_model_terms_all_significant(spark, small):
    rows = playtypes.net_playtype_model(spark, small).where("model = 'reduced'").collect()
    assert any(r["term"] == "const" for r in rows)
    assert all(r["p"] is not None and r["p"] <= 0.05 for r in rows if r["term"] != "const")


def test_fit_stats_consistent_with_predictions(spark, small):
    stats = {(r["target"], r["model"]): r for r in playtypes.playtype_model_fit_stats(spark, small).collect()}
    preds = playtypes.playtype_predictions(spark, small).collect()
    resid = np.array([r["residual"] for r in preds])
    red = stats[("off_rating", "reduced")]
    assert red["n"] == len(preds)
    assert red["mae"] == pytest.approx(np.abs(resid).mean())
    assert red["mse"] == pytest.approx((resid ** 2).mean())
    for r in preds:
        assert r["predicted"] == pytest.approx(np.round(r["actual"] - r["residual"], 2))


def _shuffled_bytes(df):
    """Bytes that the shuffles of the collected ``df`` wrote."""
    def walk(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(plan.plan())
        written, children = plan.metrics().get("shuffleBytesWritten"), plan.children()
        return (written.get().value() if written.isDefined() else 0) + sum(walk(children.apply(i)) for i in range(children.size()))

    return walk(df._jdf.queryExecution().executedPlan())
