-- Team totals resolved to the latest delivery per team, season and season type.
SELECT season, season_type, team_id, team_name, gp, w, l, off_rating, def_rating, net_rating, loaded_at
FROM team_seasons
QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
