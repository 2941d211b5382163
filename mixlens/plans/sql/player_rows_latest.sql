-- Base player feed resolved to the latest delivery per natural key.
SELECT * FROM player_seasons
QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
