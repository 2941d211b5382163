-- Box-plot numbers of the scaled per-game rates of the top-ten players.
WITH b AS (
  SELECT * FROM player_seasons WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), top AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY min DESC, player_id) <= 10
),
r AS (
  SELECT player_id, team_id,
    coalesce(CASE WHEN gp > 0 THEN fgm / gp ELSE 0 END, 0) AS fgm, coalesce(CASE WHEN gp > 0 THEN dreb / gp ELSE 0 END, 0) AS dreb,
    coalesce(CASE WHEN gp > 0 THEN fg3m / gp ELSE 0 END, 0) AS fg3m, coalesce(CASE WHEN gp > 0 THEN stl / gp ELSE 0 END, 0) AS stl,
    coalesce(CASE WHEN gp > 0 THEN ast / gp ELSE 0 END, 0) AS ast, coalesce(CASE WHEN gp > 0 THEN ftm / gp ELSE 0 END, 0) AS ftm,
    coalesce(CASE WHEN gp > 0 THEN blk / gp ELSE 0 END, 0) AS blk, coalesce(CASE WHEN gp > 0 THEN pfd / gp ELSE 0 END, 0) AS pfd,
    coalesce(CASE WHEN gp > 0 THEN oreb / gp ELSE 0 END, 0) AS oreb, coalesce(CASE WHEN gp > 0 THEN pf / gp ELSE 0 END, 0) AS pf,
    coalesce(CASE WHEN gp > 0 THEN tov / gp ELSE 0 END, 0) AS tov
  FROM top
), s AS (
  SELECT player_id, team_id,
    coalesce((fgm - min(fgm) OVER ()) / nullif(max(fgm) OVER () - min(fgm) OVER (), 0), 0) AS fgm_s,
    coalesce((dreb - min(dreb) OVER ()) / nullif(max(dreb) OVER () - min(dreb) OVER (), 0), 0) AS dreb_s,
    coalesce((fg3m - min(fg3m) OVER ()) / nullif(max(fg3m) OVER () - min(fg3m) OVER (), 0), 0) AS fg3m_s,
    coalesce((stl - min(stl) OVER ()) / nullif(max(stl) OVER () - min(stl) OVER (), 0), 0) AS stl_s,
    coalesce((ast - min(ast) OVER ()) / nullif(max(ast) OVER () - min(ast) OVER (), 0), 0) AS ast_s,
    coalesce((ftm - min(ftm) OVER ()) / nullif(max(ftm) OVER () - min(ftm) OVER (), 0), 0) AS ftm_s,
    coalesce((blk - min(blk) OVER ()) / nullif(max(blk) OVER () - min(blk) OVER (), 0), 0) AS blk_s,
    coalesce((pfd - min(pfd) OVER ()) / nullif(max(pfd) OVER () - min(pfd) OVER (), 0), 0) AS pfd_s,
    coalesce((oreb - min(oreb) OVER ()) / nullif(max(oreb) OVER () - min(oreb) OVER (), 0), 0) AS oreb_s,
    coalesce((pf - min(pf) OVER ()) / nullif(max(pf) OVER () - min(pf) OVER (), 0), 0) AS pf_s,
    coalesce((tov - min(tov) OVER ()) / nullif(max(tov) OVER () - min(tov) OVER (), 0), 0) AS tov_s
  FROM r
),
l AS (
  UNPIVOT s ON fgm_s, dreb_s, fg3m_s, stl_s, ast_s, ftm_s, blk_s, pfd_s, oreb_s, pf_s, tov_s INTO NAME feature VALUE v
), q AS (
  SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM l GROUP BY feature
)
SELECT regexp_replace(q.feature, '_s$', '') AS feature, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM l JOIN q USING (feature) GROUP BY q.feature, q1, median, q3
