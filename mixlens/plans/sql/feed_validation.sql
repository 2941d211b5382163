-- Rows breaking each feed rule, per table and rule (rules without a breach have no row).
WITH ps AS (
  SELECT 'player_seasons' AS table_name, unnest(list_filter([
    CASE WHEN gp < 0 THEN 'gp_negative' END,
    CASE WHEN w IS NOT NULL AND l IS NOT NULL AND w + l <> gp THEN 'wl_sum' END,
    CASE WHEN season_type IS NULL OR season_type NOT IN ('Regular Season', 'Playoffs') THEN 'unknown_season_type' END
  ], lambda x: x IS NOT NULL)) AS rule FROM player_seasons
), ts AS (
  SELECT 'team_seasons' AS table_name, unnest(list_filter([
    CASE WHEN gp < 0 THEN 'gp_negative' END,
    CASE WHEN w IS NOT NULL AND l IS NOT NULL AND w + l <> gp THEN 'wl_sum' END,
    CASE WHEN season_type IS NULL OR season_type NOT IN ('Regular Season', 'Playoffs') THEN 'unknown_season_type' END
  ], lambda x: x IS NOT NULL)) AS rule FROM team_seasons
), pu AS (
  SELECT 'player_usage' AS table_name, unnest(list_filter([
    CASE WHEN gp < 0 THEN 'gp_negative' END,
    CASE WHEN len(list_filter([usg_pct, pct_fgm, pct_fga, pct_fg3m, pct_fg3a, pct_ftm, pct_fta, pct_oreb, pct_dreb,
                                pct_reb, pct_ast, pct_tov, pct_stl, pct_blk, pct_blka, pct_pf, pct_pfd, pct_pts],
                               lambda x: x IS NOT NULL AND NOT isnan(x) AND (x < 0 OR x > 1))) > 0 THEN 'share_range' END,
    CASE WHEN len(list_filter([usg_pct, pct_fgm, pct_fga, pct_fg3m, pct_fg3a, pct_ftm, pct_fta, pct_oreb, pct_dreb,
                                pct_reb, pct_ast, pct_tov, pct_stl, pct_blk, pct_blka, pct_pf, pct_pfd, pct_pts],
                               lambda x: x IS NOT NULL AND isnan(x))) > 0 THEN 'share_nan' END,
    CASE WHEN season_type IS NULL OR season_type NOT IN ('Regular Season', 'Playoffs') THEN 'unknown_season_type' END
  ], lambda x: x IS NOT NULL)) AS rule FROM player_usage
), tp AS (
  SELECT 'team_playtypes' AS table_name, unnest(list_filter([
    CASE WHEN gp < 0 THEN 'gp_negative' END,
    CASE WHEN poss_pct IS NOT NULL AND NOT isnan(poss_pct) AND (poss_pct < 0 OR poss_pct > 1) THEN 'share_range' END,
    CASE WHEN poss_pct IS NOT NULL AND isnan(poss_pct) THEN 'share_nan' END,
    CASE WHEN season_type IS NULL OR season_type NOT IN ('Regular Season', 'Playoffs') THEN 'unknown_season_type' END,
    CASE WHEN play_type IS NULL OR play_type NOT IN ('Isolation', 'Transition', 'PRBallHandler', 'PRRollman', 'Postup',
      'Spotup', 'Handoff', 'Cut', 'OffScreen', 'Misc') THEN 'bad_play_type' END
  ], lambda x: x IS NOT NULL)) AS rule FROM team_playtypes
)
SELECT table_name, rule, count(*)::BIGINT AS rows FROM (
  SELECT * FROM ps UNION ALL SELECT * FROM ts UNION ALL SELECT * FROM pu UNION ALL SELECT * FROM tp
) GROUP BY table_name, rule
