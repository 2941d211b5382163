-- Linear-interpolated 0.75 quantile of each usage share (2024-25 regular season), NaN skipped.
WITH u AS (
  SELECT * FROM player_usage WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), l AS (
  UNPIVOT u ON pct_fg3m, pct_fgm, pct_stl, pct_blk, pct_oreb, pct_dreb, pct_ast, pct_tov, pct_pts
  INTO NAME feature VALUE v
)
SELECT feature, quantile_cont(CASE WHEN isnan(v) THEN NULL ELSE v END, 0.75) AS threshold,
       count(CASE WHEN isnan(v) THEN NULL ELSE v END)::BIGINT AS n
FROM l GROUP BY feature
