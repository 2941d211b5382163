"""Nearest neighbours and compared models against plain versions; the small rows are made up."""

import math

import numpy as np
import pytest
from conftest import rows_of_sql

from mixlens.operators.comparison import compare_models
from mixlens.operators.neighbours import nearest_neighbours
from mixlens.plans import comparisons


@pytest.mark.parametrize("n", [0, 1, 3, 500])
def test_neighbours_equal_brute_force(spark, n):
    pick = np.random.default_rng(n)
    x = pick.integers(9, size=(n, 3)) / 8  # exact sums, so ties are exact too
    x[: n // 3] = x[:1]  # a third of the rows are equal
    rows = {int(i * 7 % 1009): tuple(map(float, v)) for i, v in enumerate(x)}
    want = []
    for i, v in rows.items():
        near = sorted((math.dist(v, u), j) for j, u in rows.items() if j != i)[:5]
        want += [(i, place, j, pytest.approx(d, abs=1e-12)) for place, (d, j) in enumerate(near, 1)]
    df = spark.createDataFrame([(i, *v) for i, v in rows.items()], "key long, a double, b double, c double")
    got = nearest_neighbours(df, "key", ["a", "b", "c"], block_rows=40).collect()
    assert sorted(map(tuple, got)) == sorted(want, key=lambda r: r[:2])


def test_comparable_players_are_nearest_over_the_whole_season(spark, odd):
    weights = {"fgm": 0.666284, "dreb": 0.454771, "fg3m": 0.403160, "stl": 0.334396, "ast": 0.302946, "ftm": 0.211148,
               "blk": 0.205620, "pfd": 0.123648, "oreb": 0.101541, "pf": 0.205090, "tov": 0.680298}
    shares = [f"coalesce(if(isnan(pct_{s}), 0, pct_{s}), 0) * {w} AS {s}" for s, w in weights.items()]
    _, rows = rows_of_sql(odd, f"""
        WITH u AS (SELECT * FROM player_usage WHERE season = '2024-25' AND season_type = 'Regular Season'
                   QUALIFY row_number() OVER (PARTITION BY player_id, team_id ORDER BY loaded_at DESC) = 1)
        SELECT player_id, {', '.join(shares)}, coalesce(if(isnan(usg_pct), 0, usg_pct), 0) AS usg FROM u
        QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY gp DESC, team_id) = 1""")
    points = {r[0]: r[1:] for r in rows}
    got = {}
    for r in comparisons.comparable_players(spark, odd).collect():
        got.setdefault(r.player_id, {})[r.position] = r.distance
        assert r.distance == pytest.approx(math.dist(points[r.player_id], points[r.other_player_id]), abs=1e-12)
    assert set(got) == set(points)
    for i, places in got.items():
        near = sorted(math.dist(points[i], p) for j, p in points.items() if j != i)[:5]
        assert [places[k] for k in range(1, len(near) + 1)] == pytest.approx(near, abs=1e-12)


def left_out(x, y):
    """Errors of each row under a fit to all others, or None if these do not determine a prediction."""
    errors = []
    for i in range(len(y)):
        others = np.delete(x, i, axis=0)
        if not len(others) or np.linalg.matrix_rank(np.vstack((others, x[i]))) > np.linalg.matrix_rank(others):
            return None
        errors.append(y[i] - x[i] @ np.linalg.lstsq(others, np.delete(y, i), rcond=None)[0])
    return math.sqrt(np.mean(np.square(errors)))


def test_left_out_errors_equal_refits(spark):
    pick = np.random.default_rng(5)
    rows = [(g, *map(float, pick.normal(size=3)), 0.0) for g, n in (("a", 30), ("b", 5), ("c", 1), ("d", 12)) for _ in range(n)]
    # In group d, only one row has a value of its own in the last column.
    rows = [(*r[:4], float(r[0] == "d" and i == len(rows) - 1), 3 * r[1] - r[2] + pick.normal()) for i, r in enumerate(rows)]
    models = {"none": [], "two": ["p", "q"], "all": ["p", "q", "r", "s"]}
    df = spark.createDataFrame(rows, "g string, p double, q double, r double, s double, y double")
    for found in compare_models(df, models, "y", ["g"]).collect():
        mine = np.array([r[1:] for r in rows if r[0] == found.g])
        x = np.column_stack([np.ones(len(mine)), *[mine[:, "pqrs".index(f)] for f in models[found.model]]])
        y, terms = mine[:, -1], len(models[found.model])
        want = left_out(x, y)
        assert found.left_out_rmse == (None if want is None else pytest.approx(want, rel=1e-6)), found
        if len(y) > terms + 1:
            error = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
            assert found.rmse == pytest.approx(math.sqrt(np.mean(error ** 2)))
            assert found.r2 == pytest.approx(1 - (error @ error) / ((y - y.mean()) @ (y - y.mean())))
        else:
            assert found.rmse is found.r2 is found.adj_r2 is None


def test_success_models_of_every_season(spark, small):
    rows = comparisons.success_model_comparison(spark, small).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.season, r.season_type), {})[r.model] = r
    assert all(set(g) == {"none", "archetypes", "play_types", "team_stats"} and len({r.n for r in g.values()}) == 1
               for g in groups.values())
    assert {g["play_types"].terms for g in groups.values()} == {20} and {g["none"].r2 for g in groups.values()} <= {0.0, None}
