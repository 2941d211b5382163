-- Per-game rates of current Base rows with a zero guard; Misc rates from a left join.
WITH b AS (
  SELECT * FROM player_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT * FROM player_misc
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
)
SELECT b.season, b.season_type, b.player_id, b.team_id,
  CASE WHEN b.min IS NULL OR isnan(b.min) THEN NULL WHEN b.gp > 0 THEN b.min / b.gp ELSE 0 END AS min_avg,
  CASE WHEN b.fgm IS NULL THEN NULL WHEN b.gp > 0 THEN b.fgm / b.gp ELSE 0 END AS fgm_avg,
  CASE WHEN b.fg3m IS NULL THEN NULL WHEN b.gp > 0 THEN b.fg3m / b.gp ELSE 0 END AS fg3m_avg,
  CASE WHEN b.ftm IS NULL THEN NULL WHEN b.gp > 0 THEN b.ftm / b.gp ELSE 0 END AS ftm_avg,
  CASE WHEN b.oreb IS NULL THEN NULL WHEN b.gp > 0 THEN b.oreb / b.gp ELSE 0 END AS oreb_avg,
  CASE WHEN b.dreb IS NULL THEN NULL WHEN b.gp > 0 THEN b.dreb / b.gp ELSE 0 END AS dreb_avg,
  CASE WHEN b.ast IS NULL THEN NULL WHEN b.gp > 0 THEN b.ast / b.gp ELSE 0 END AS ast_avg,
  CASE WHEN b.tov IS NULL THEN NULL WHEN b.gp > 0 THEN b.tov / b.gp ELSE 0 END AS tov_avg,
  CASE WHEN b.stl IS NULL THEN NULL WHEN b.gp > 0 THEN b.stl / b.gp ELSE 0 END AS stl_avg,
  CASE WHEN b.blk IS NULL THEN NULL WHEN b.gp > 0 THEN b.blk / b.gp ELSE 0 END AS blk_avg,
  CASE WHEN b.pf IS NULL THEN NULL WHEN b.gp > 0 THEN b.pf / b.gp ELSE 0 END AS pf_avg,
  CASE WHEN b.pfd IS NULL THEN NULL WHEN b.gp > 0 THEN b.pfd / b.gp ELSE 0 END AS pfd_avg,
  CASE WHEN b.pts IS NULL THEN NULL WHEN b.gp > 0 THEN b.pts / b.gp ELSE 0 END AS pts_avg,
  CASE WHEN b.reb IS NULL THEN NULL WHEN b.gp > 0 THEN b.reb / b.gp ELSE 0 END AS reb_avg,
  CASE WHEN m.pts_paint IS NULL OR isnan(m.pts_paint) THEN NULL WHEN b.gp > 0 THEN m.pts_paint / b.gp ELSE 0 END AS pts_paint_avg,
  CASE WHEN m.opp_pts_paint IS NULL OR isnan(m.opp_pts_paint) THEN NULL WHEN b.gp > 0 THEN m.opp_pts_paint / b.gp ELSE 0 END AS opp_pts_paint_avg
FROM b LEFT JOIN m USING (season, season_type, player_id, team_id)
