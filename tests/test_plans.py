"""Physical plans: filters reach the scan, columns are pruned, top-N trims before the shuffle,
and no row-at-a-time Python function runs in a query."""

import pytest

from mixlens.plans import archetypes, entities, playtypes, teams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = {
    "archetype_exposure": archetypes.archetype_exposure,
    "archetype_labels": archetypes.archetype_labels,
    "top_minutes_per_team": entities.top_minutes_per_team,
    "per_game_rates": entities.per_game_rates,
    "suffixed_family_join": entities.suffixed_family_join,
    "playtype_share_matrix": playtypes.playtype_share_matrix,
    "team_rating_ranks": teams.team_rating_ranks,
}


@pytest.mark.parametrize("name", sorted(LAZY))
def test_no_row_at_a_time_python(spark, small, name):
    plan = _plan(LAZY[name](spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_season_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(archetypes.archetype_labels(spark, small))
    assert "PushedFilters: [IsNotNull(season), IsNotNull(season_type), EqualTo(season,2024-25)" in plan


def test_top_minutes_trims_before_the_shuffle(spark, small):
    plan = _plan(entities.top_minutes_per_team(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(teams.team_rating_ranks(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "pts" not in scan.split("ReadSchema")[1] and "off_rating" in scan


def test_family_joins_reuse_the_resolution_shuffle(spark, small):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(entities.suffixed_family_join(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    # One hash shuffle per feed (resolving current rows); the four joins add none.
    assert plan.count("Exchange hashpartitioning") == 5 and plan.count("SortMergeJoin") == 4
