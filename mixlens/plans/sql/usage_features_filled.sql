-- Current usage rows of all seasons with NULL and NaN shares as 0.
WITH u AS (
  SELECT * FROM player_usage
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
)
SELECT season, season_type, player_id, team_id,
  CASE WHEN usg_pct IS NULL OR isnan(usg_pct) THEN 0 ELSE usg_pct END AS usg_pct,
  CASE WHEN pct_fgm IS NULL OR isnan(pct_fgm) THEN 0 ELSE pct_fgm END AS pct_fgm,
  CASE WHEN pct_fg3m IS NULL OR isnan(pct_fg3m) THEN 0 ELSE pct_fg3m END AS pct_fg3m,
  CASE WHEN pct_ftm IS NULL OR isnan(pct_ftm) THEN 0 ELSE pct_ftm END AS pct_ftm,
  CASE WHEN pct_oreb IS NULL OR isnan(pct_oreb) THEN 0 ELSE pct_oreb END AS pct_oreb,
  CASE WHEN pct_dreb IS NULL OR isnan(pct_dreb) THEN 0 ELSE pct_dreb END AS pct_dreb,
  CASE WHEN pct_ast IS NULL OR isnan(pct_ast) THEN 0 ELSE pct_ast END AS pct_ast,
  CASE WHEN pct_tov IS NULL OR isnan(pct_tov) THEN 0 ELSE pct_tov END AS pct_tov,
  CASE WHEN pct_stl IS NULL OR isnan(pct_stl) THEN 0 ELSE pct_stl END AS pct_stl,
  CASE WHEN pct_blk IS NULL OR isnan(pct_blk) THEN 0 ELSE pct_blk END AS pct_blk,
  CASE WHEN pct_pf IS NULL OR isnan(pct_pf) THEN 0 ELSE pct_pf END AS pct_pf,
  CASE WHEN pct_pfd IS NULL OR isnan(pct_pfd) THEN 0 ELSE pct_pfd END AS pct_pfd
FROM u
