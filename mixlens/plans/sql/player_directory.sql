-- The most frequent clean spelling of each player's name, with career totals.
WITH p AS (
  SELECT *, trim(regexp_replace(nfc_normalize(player_name), '[\p{Z}\t-\r\x{85}]+', ' ', 'g')) AS name FROM player_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), n AS (
  SELECT player_id, name FROM p GROUP BY player_id, name
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, name DESC) = 1
)
SELECT player_id, any_value(n.name) AS player_name, min(season) AS first_season, max(season) AS last_season,
  count(DISTINCT season) AS seasons, count(DISTINCT team_id) AS teams, sum(gp)::BIGINT AS games, sum(min) AS minutes
FROM p JOIN n USING (player_id) GROUP BY player_id
