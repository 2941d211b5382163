-- Rows, teams, feature count and exact medians of the wide table's weighted per-game rates.
WITH b AS (
  SELECT * FROM player_seasons WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), top AS (
  SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY min DESC, player_id) <= 10
),
cur_u AS (SELECT * FROM player_usage WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1),
cur_a AS (SELECT * FROM player_advanced WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1),
cur_m AS (SELECT * FROM player_misc WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1),
cur_s AS (SELECT * FROM player_scoring WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1),
w AS (
  SELECT top.team_id,
    CASE WHEN top.gp > 0 THEN top.fgm / top.gp ELSE 0 END AS fgm_avg, CASE WHEN top.gp > 0 THEN top.dreb / top.gp ELSE 0 END AS dreb_avg,
    CASE WHEN top.gp > 0 THEN top.fg3m / top.gp ELSE 0 END AS fg3m_avg, CASE WHEN top.gp > 0 THEN top.stl / top.gp ELSE 0 END AS stl_avg,
    CASE WHEN top.gp > 0 THEN top.ast / top.gp ELSE 0 END AS ast_avg, CASE WHEN top.gp > 0 THEN top.ftm / top.gp ELSE 0 END AS ftm_avg,
    CASE WHEN top.gp > 0 THEN top.blk / top.gp ELSE 0 END AS blk_avg, CASE WHEN top.gp > 0 THEN top.pfd / top.gp ELSE 0 END AS pfd_avg,
    CASE WHEN top.gp > 0 THEN top.oreb / top.gp ELSE 0 END AS oreb_avg, CASE WHEN top.gp > 0 THEN top.pf / top.gp ELSE 0 END AS pf_avg,
    CASE WHEN top.gp > 0 THEN top.tov / top.gp ELSE 0 END AS tov_avg
  FROM top JOIN cur_u u USING (player_id, team_id) JOIN cur_a a USING (player_id, team_id)
    JOIN cur_m m USING (player_id, team_id) JOIN cur_s sc USING (player_id, team_id)
), l AS (
  UNPIVOT w ON fgm_avg, dreb_avg, fg3m_avg, stl_avg, ast_avg, ftm_avg, blk_avg, pfd_avg, oreb_avg, pf_avg, tov_avg
  INTO NAME feature VALUE v
)
SELECT feature, (SELECT count(*) FROM w)::BIGINT AS rows, (SELECT count(DISTINCT team_id) FROM w)::BIGINT AS teams,
       11::INT AS features, quantile_cont(v, 0.5) AS median
FROM l GROUP BY feature
