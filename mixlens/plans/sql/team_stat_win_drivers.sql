-- Correlation of each per-game team statistic (and wins itself) with wins, 2024-25 regular season.
WITH t AS (
  SELECT * FROM team_seasons WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT w::DOUBLE AS w, fgm / nullif(gp, 0) AS fgm_pg, dreb / nullif(gp, 0) AS dreb_pg, fg3m / nullif(gp, 0) AS fg3m_pg,
    stl / nullif(gp, 0) AS stl_pg, ast / nullif(gp, 0) AS ast_pg, ftm / nullif(gp, 0) AS ftm_pg,
    blk / nullif(gp, 0) AS blk_pg, pfd / nullif(gp, 0) AS pfd_pg, oreb / nullif(gp, 0) AS oreb_pg,
    pf / nullif(gp, 0) AS pf_pg, tov / nullif(gp, 0) AS tov_pg, w::DOUBLE AS w_self
  FROM t
), l AS (
  UNPIVOT r ON fgm_pg, dreb_pg, fg3m_pg, stl_pg, ast_pg, ftm_pg, blk_pg, pfd_pg, oreb_pg, pf_pg, tov_pg, w_self
  INTO NAME feature VALUE x
), c AS (
  SELECT CASE WHEN feature = 'w_self' THEN 'w' ELSE feature END AS feature,
         CASE WHEN regr_sxx(w, x) > 0 AND regr_syy(w, x) > 0 THEN regr_sxy(w, x) / sqrt(regr_sxx(w, x) * regr_syy(w, x)) END AS corr
  FROM l WHERE x IS NOT NULL AND w IS NOT NULL GROUP BY feature
), names(feature) AS (VALUES ('fgm_pg'), ('dreb_pg'), ('fg3m_pg'), ('stl_pg'), ('ast_pg'), ('ftm_pg'), ('blk_pg'),
  ('pfd_pg'), ('oreb_pg'), ('pf_pg'), ('tov_pg'), ('w'))
SELECT names.feature, CASE WHEN names.feature = 'w' AND c.corr IS NOT NULL THEN 1.0 ELSE c.corr END AS corr,
       row_number() OVER (ORDER BY c.corr DESC NULLS LAST, names.feature)::INT AS position
FROM names LEFT JOIN c USING (feature)
