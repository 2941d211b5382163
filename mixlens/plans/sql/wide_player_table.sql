-- Wide player table ids and per-game rates: top ten by minutes per team joined with all families.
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
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1)
SELECT top.player_id, top.team_id, top.gp, top.min,
  CASE WHEN top.fgm IS NULL THEN NULL WHEN top.gp > 0 THEN top.fgm / top.gp ELSE 0 END AS fgm_avg,
  CASE WHEN top.fg3m IS NULL THEN NULL WHEN top.gp > 0 THEN top.fg3m / top.gp ELSE 0 END AS fg3m_avg,
  CASE WHEN top.ftm IS NULL THEN NULL WHEN top.gp > 0 THEN top.ftm / top.gp ELSE 0 END AS ftm_avg,
  CASE WHEN top.oreb IS NULL THEN NULL WHEN top.gp > 0 THEN top.oreb / top.gp ELSE 0 END AS oreb_avg,
  CASE WHEN top.dreb IS NULL THEN NULL WHEN top.gp > 0 THEN top.dreb / top.gp ELSE 0 END AS dreb_avg,
  CASE WHEN top.ast IS NULL THEN NULL WHEN top.gp > 0 THEN top.ast / top.gp ELSE 0 END AS ast_avg,
  CASE WHEN top.tov IS NULL THEN NULL WHEN top.gp > 0 THEN top.tov / top.gp ELSE 0 END AS tov_avg,
  CASE WHEN top.stl IS NULL THEN NULL WHEN top.gp > 0 THEN top.stl / top.gp ELSE 0 END AS stl_avg,
  CASE WHEN top.blk IS NULL THEN NULL WHEN top.gp > 0 THEN top.blk / top.gp ELSE 0 END AS blk_avg,
  CASE WHEN top.pf IS NULL THEN NULL WHEN top.gp > 0 THEN top.pf / top.gp ELSE 0 END AS pf_avg,
  CASE WHEN top.pfd IS NULL THEN NULL WHEN top.gp > 0 THEN top.pfd / top.gp ELSE 0 END AS pfd_avg,
  CASE WHEN top.pts IS NULL THEN NULL WHEN top.gp > 0 THEN top.pts / top.gp ELSE 0 END AS pts_avg,
  CASE WHEN top.reb IS NULL THEN NULL WHEN top.gp > 0 THEN top.reb / top.gp ELSE 0 END AS reb_avg,
  CASE WHEN top.min IS NULL THEN NULL WHEN top.gp > 0 THEN top.min / top.gp ELSE 0 END AS min_avg,
  CASE WHEN m.pts_paint IS NULL OR isnan(m.pts_paint) THEN NULL WHEN top.gp > 0 THEN m.pts_paint / top.gp ELSE 0 END AS pts_paint_avg,
  CASE WHEN m.pts_fb IS NULL OR isnan(m.pts_fb) THEN NULL WHEN top.gp > 0 THEN m.pts_fb / top.gp ELSE 0 END AS pts_fb_avg,
  CASE WHEN m.opp_pts_paint IS NULL OR isnan(m.opp_pts_paint) THEN NULL WHEN top.gp > 0 THEN m.opp_pts_paint / top.gp ELSE 0 END AS opp_pts_paint_avg,
  CASE WHEN a.poss IS NULL OR isnan(a.poss) THEN NULL WHEN top.gp > 0 THEN a.poss / top.gp ELSE 0 END AS poss_avg
FROM top JOIN cur_u u USING (player_id, team_id) JOIN cur_a a USING (player_id, team_id)
  JOIN cur_m m USING (player_id, team_id) JOIN cur_s sc USING (player_id, team_id)
