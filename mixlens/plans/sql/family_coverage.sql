-- Base keys missing from each family and family keys missing from Base, per season and type.
WITH b AS (SELECT DISTINCT season, season_type, player_id, team_id FROM player_seasons),
fams AS (
  SELECT DISTINCT 'player_usage' AS family, season, season_type, player_id, team_id FROM player_usage
  UNION ALL SELECT DISTINCT 'player_advanced', season, season_type, player_id, team_id FROM player_advanced
  UNION ALL SELECT DISTINCT 'player_misc', season, season_type, player_id, team_id FROM player_misc
  UNION ALL SELECT DISTINCT 'player_scoring', season, season_type, player_id, team_id FROM player_scoring
), names(family) AS (VALUES ('player_usage'), ('player_advanced'), ('player_misc'), ('player_scoring')),
bf AS (SELECT names.family, b.* FROM names, b)
SELECT coalesce(bf.family, fams.family) AS family, coalesce(bf.season, fams.season) AS season,
       coalesce(bf.season_type, fams.season_type) AS season_type,
       count(*) FILTER (WHERE fams.player_id IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE bf.player_id IS NULL)::BIGINT AS extra
FROM bf FULL OUTER JOIN fams ON bf.family = fams.family AND bf.season = fams.season
  AND bf.season_type = fams.season_type AND bf.player_id = fams.player_id AND bf.team_id = fams.team_id
GROUP BY 1, 2, 3
