-- Ten players with most total minutes per team season, ties to the lower player id.
WITH cur AS (
  SELECT * FROM player_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
)
SELECT season, season_type, team_id, player_id, min, position::INT AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY min DESC, player_id) AS position
  FROM cur) WHERE position <= 10
