-- Usage shares (2024-25 regular season, gaps 0) times their fixed importance weights.
WITH u AS (
  SELECT * FROM player_usage WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), z AS (
  SELECT player_id, team_id,
    CASE WHEN pct_fgm IS NULL OR isnan(pct_fgm) THEN 0 ELSE pct_fgm END AS fgm,
    CASE WHEN pct_dreb IS NULL OR isnan(pct_dreb) THEN 0 ELSE pct_dreb END AS dreb,
    CASE WHEN pct_fg3m IS NULL OR isnan(pct_fg3m) THEN 0 ELSE pct_fg3m END AS fg3m,
    CASE WHEN pct_stl IS NULL OR isnan(pct_stl) THEN 0 ELSE pct_stl END AS stl,
    CASE WHEN pct_ast IS NULL OR isnan(pct_ast) THEN 0 ELSE pct_ast END AS ast,
    CASE WHEN pct_ftm IS NULL OR isnan(pct_ftm) THEN 0 ELSE pct_ftm END AS ftm,
    CASE WHEN pct_blk IS NULL OR isnan(pct_blk) THEN 0 ELSE pct_blk END AS blk,
    CASE WHEN pct_pfd IS NULL OR isnan(pct_pfd) THEN 0 ELSE pct_pfd END AS pfd,
    CASE WHEN pct_oreb IS NULL OR isnan(pct_oreb) THEN 0 ELSE pct_oreb END AS oreb,
    CASE WHEN pct_pf IS NULL OR isnan(pct_pf) THEN 0 ELSE pct_pf END AS pf,
    CASE WHEN pct_tov IS NULL OR isnan(pct_tov) THEN 0 ELSE pct_tov END AS tov,
    CASE WHEN usg_pct IS NULL OR isnan(usg_pct) THEN 0 ELSE usg_pct END AS usg
  FROM u
)
SELECT player_id, team_id, fgm * 0.666284 AS pct_fgm_w, dreb * 0.454771 AS pct_dreb_w, fg3m * 0.403160 AS pct_fg3m_w,
  stl * 0.334396 AS pct_stl_w, ast * 0.302946 AS pct_ast_w, ftm * 0.211148 AS pct_ftm_w, blk * 0.205620 AS pct_blk_w,
  pfd * 0.123648 AS pct_pfd_w, oreb * 0.101541 AS pct_oreb_w, pf * 0.205090 AS pct_pf_w, tov * 0.680298 AS pct_tov_w,
  usg * 1.0 AS usg_pct_w
FROM z
