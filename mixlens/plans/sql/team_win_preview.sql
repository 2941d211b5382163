-- Five teams with most wins per season and type, ties to the lower team id, with abbreviation.
WITH t AS (
  SELECT * FROM team_seasons
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
), r AS (
  SELECT season, season_type, team_id, w,
         row_number() OVER (PARTITION BY season, season_type ORDER BY w DESC, team_id) AS position
  FROM t WHERE w IS NOT NULL
)
SELECT r.season, r.season_type, r.position::INT AS position, r.team_id, teams.abbreviation, r.w
FROM r LEFT JOIN teams USING (team_id) WHERE r.position <= 5
