"""Season-to-season studies against NumPy fits on the exposure rows of the reference SQL."""

import numpy as np
import pytest
from conftest import rows_of_sql

from mixlens.plans import outlook
from mixlens.plans.archetypes import EXPOSURE_COLUMNS
from mixlens.plans.sql import sql_text
from mixlens.presets import ARCHETYPES


@pytest.fixture(scope="module")
def pairs(small):
    """``(later season, wins, minutes, next wins, next minutes)`` of every pair."""
    names, rows = rows_of_sql(small, sql_text("archetype_exposure_all_seasons"))
    seasons = {}
    for row in (dict(zip(names, r)) for r in rows):
        if row["season_type"] == "Regular Season" and row["wins"] is not None:
            _, _, minutes = seasons.setdefault((row["team_id"], int(row["season"][:4])), (row["season"], row["wins"], [0.0] * 10))
            minutes[ARCHETYPES.index(row["archetype"])] = row["minutes"]
    found = [(seasons[team, year + 1][0], wins, minutes, *seasons[team, year + 1][1:])
             for (team, year), (_, wins, minutes) in seasons.items() if (team, year + 1) in seasons]
    assert len(found) > 30
    return found


def test_win_changes_equal_a_direct_fit(spark, small, pairs):
    x = np.array([[1.0, *(np.array(b) - np.array(a))] for _, _, a, _, b in pairs])
    y = np.array([after - before for _, before, _, after, _ in pairs], dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    spread = ((y - x @ coef) ** 2).sum() / (len(y) - 11)
    errors = np.sqrt(spread * np.diag(np.linalg.inv(x.T @ x)))
    got = {r["term"]: r for r in outlook.win_change_study(spark, small).collect()}
    assert list(got) == ["const", *EXPOSURE_COLUMNS]
    for term, c, e in zip(got, coef, errors):
        assert (got[term]["coef"], got[term]["std_err"], got[term]["t"]) == pytest.approx((c, e, c / e), rel=1e-6)
        assert got[term]["n"] == len(pairs) and 0 <= got[term]["p"] <= 1


def test_each_forecast_learns_from_earlier_seasons_only(spark, small, pairs):
    got = {r["season"]: r for r in outlook.win_forecast_backtest(spark, small).collect()}
    assert set(got) == {p[0] for p in pairs}
    fitted = 0
    for season, row in got.items():
        design = lambda rows: (np.array([[1.0, wins, *minutes] for _, wins, minutes, _, _ in rows]).reshape(-1, 12),
                               np.array([p[3] for p in rows], dtype=float))
        (x, y), (test_x, test_y) = design([p for p in pairs if p[0] < season]), design([p for p in pairs if p[0] == season])
        assert (row["train_pairs"], row["test_pairs"]) == (len(x), len(test_x))
        assert row["repeat_rmse"] == pytest.approx(np.sqrt(((test_y - test_x[:, 1]) ** 2).mean()))
        if len(x) and np.linalg.matrix_rank(x) == 12:
            fitted += 1
            coef, *_ = np.linalg.lstsq(x, y, rcond=None)
            assert row["forecast_rmse"] == pytest.approx(np.sqrt(((test_y - test_x @ coef) ** 2).mean()), rel=1e-6)
        else:
            assert row["forecast_rmse"] is None
    assert fitted
