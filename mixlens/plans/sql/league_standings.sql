-- League tables per season and type, ranked by share of games won.
WITH t AS (
  SELECT season, season_type, team_id, coalesce(w, gp - l) AS wins, l AS losses FROM team_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
), s AS (
  SELECT t.*, league_id, league_code, wins::DOUBLE / nullif(wins + losses, 0) AS win_share
  FROM t JOIN (SELECT DISTINCT team_id, league_id FROM teams) USING (team_id)
         JOIN (SELECT DISTINCT league_id, league_code FROM leagues) USING (league_id)
)
SELECT season, season_type, league_code, team_id,
  CASE WHEN win_share IS NOT NULL THEN rank() OVER (PARTITION BY season, season_type, league_id ORDER BY win_share DESC NULLS LAST) END::BIGINT AS position,
  wins, losses, win_share,
  (max(wins - losses) OVER (PARTITION BY season, season_type, league_id) - (wins - losses)) / 2 AS games_behind
FROM s
