-- Per-game team statistics (NULL on a zero divisor) and wins of current team rows.
WITH t AS (
  SELECT * FROM team_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
)
SELECT season, season_type, team_id, w,
  fgm / nullif(gp, 0) AS fgm_pg, dreb / nullif(gp, 0) AS dreb_pg, fg3m / nullif(gp, 0) AS fg3m_pg,
  stl / nullif(gp, 0) AS stl_pg, ast / nullif(gp, 0) AS ast_pg, ftm / nullif(gp, 0) AS ftm_pg,
  blk / nullif(gp, 0) AS blk_pg, pfd / nullif(gp, 0) AS pfd_pg, oreb / nullif(gp, 0) AS oreb_pg,
  pf / nullif(gp, 0) AS pf_pg, tov / nullif(gp, 0) AS tov_pg
FROM t
