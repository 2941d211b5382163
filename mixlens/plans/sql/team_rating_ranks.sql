-- Competition ranks of the three ratings per season and type; NULL ratings get no rank.
WITH t AS (
  SELECT * FROM team_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
)
SELECT season, season_type, team_id,
  CASE WHEN off_rating IS NULL THEN NULL ELSE rank() OVER (PARTITION BY season, season_type, off_rating IS NULL ORDER BY off_rating DESC) END::BIGINT AS off_rank,
  CASE WHEN def_rating IS NULL THEN NULL ELSE rank() OVER (PARTITION BY season, season_type, def_rating IS NULL ORDER BY def_rating ASC) END::BIGINT AS def_rank,
  CASE WHEN net_rating IS NULL THEN NULL ELSE rank() OVER (PARTITION BY season, season_type, net_rating IS NULL ORDER BY net_rating DESC) END::BIGINT AS net_rank
FROM t
