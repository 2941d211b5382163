-- Correlation of each per-game team statistic with wins per season and type.
WITH t AS (
  SELECT * FROM team_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT season, season_type, w::DOUBLE AS w, fgm / nullif(gp, 0) AS fgm_pg, dreb / nullif(gp, 0) AS dreb_pg,
    fg3m / nullif(gp, 0) AS fg3m_pg, stl / nullif(gp, 0) AS stl_pg, ast / nullif(gp, 0) AS ast_pg,
    ftm / nullif(gp, 0) AS ftm_pg, blk / nullif(gp, 0) AS blk_pg, pfd / nullif(gp, 0) AS pfd_pg,
    oreb / nullif(gp, 0) AS oreb_pg, pf / nullif(gp, 0) AS pf_pg, tov / nullif(gp, 0) AS tov_pg
  FROM t
), l AS (
  UNPIVOT r ON fgm_pg, dreb_pg, fg3m_pg, stl_pg, ast_pg, ftm_pg, blk_pg, pfd_pg, oreb_pg, pf_pg, tov_pg
  INTO NAME feature VALUE x
), c AS (
  SELECT season, season_type, feature,
         CASE WHEN regr_sxx(w, x) > 0 AND regr_syy(w, x) > 0 THEN regr_sxy(w, x) / sqrt(regr_sxx(w, x) * regr_syy(w, x)) END AS corr
  FROM l GROUP BY season, season_type, feature
)
SELECT season, season_type, replace(feature, '_pg', '') AS feature, corr,
       row_number() OVER (PARTITION BY season, season_type ORDER BY corr DESC NULLS LAST, c.feature)::INT AS position
FROM c
