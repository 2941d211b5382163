-- One line per player, season and type; a total is null if any of the player's rows lacks it.
WITH p AS (
  SELECT * REPLACE (CASE WHEN isnan(pfd) THEN NULL ELSE pfd END AS pfd) FROM player_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
)
SELECT season, season_type, player_id, count(*) AS teams, first(team_id ORDER BY min DESC, team_id) AS main_team_id,
  sum(gp)::BIGINT AS gp, sum(min) AS min, sum(fgm) AS fgm, sum(fga) AS fga, sum(fg3m) AS fg3m, sum(fg3a) AS fg3a,
  sum(ftm) AS ftm, sum(fta) AS fta, sum(oreb) AS oreb, sum(dreb) AS dreb, sum(ast) AS ast, sum(tov) AS tov,
  sum(stl) AS stl, sum(blk) AS blk, sum(pf) AS pf, CASE WHEN count(pfd) = count(*) THEN sum(pfd) END AS pfd, sum(pts) AS pts,
  sum(fgm) / nullif(sum(fga), 0) AS fg_pct, sum(fg3m) / nullif(sum(fg3a), 0) AS fg3_pct, sum(ftm) / nullif(sum(fta), 0) AS ft_pct
FROM p GROUP BY ALL
