from conftest import assert_same_rows

from mixlens.plans import archetypes
from mixlens.plans.sql import sql_text


def test_archetype_exposure_matches_sql(spark, small):
    df = archetypes.archetype_exposure(spark, small)
    assert df.columns == ["team_id", "archetype", "minutes", "wins"]
    assert_same_rows(df, small, sql_text("archetype_exposure"))


def test_archetype_exposure_on_odd_rows(spark, odd):
    assert_same_rows(archetypes.archetype_exposure(spark, odd), odd, sql_text("archetype_exposure"))
