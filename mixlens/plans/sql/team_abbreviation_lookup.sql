-- First abbreviation per team id in the play-type feed against the team dimension.
WITH f AS (
  SELECT team_id, arg_min(team_abbreviation, (loaded_at, team_abbreviation)) AS first_abbreviation
  FROM team_playtypes GROUP BY team_id
)
SELECT f.team_id, f.first_abbreviation, teams.abbreviation AS current_abbreviation,
  CASE WHEN teams.abbreviation IS NULL THEN NULL ELSE upper(trim(f.first_abbreviation)) <> teams.abbreviation END AS changed
FROM f LEFT JOIN teams USING (team_id)
