-- Teams present in the play-type feed per season and type, and how many of the 20 slices each lacks.
SELECT season, season_type, team_id, count(DISTINCT lower(trim(play_type)) || '_' || lower(type_grouping))::BIGINT AS slices,
       (20 - count(DISTINCT lower(trim(play_type)) || '_' || lower(type_grouping)))::BIGINT AS missing
FROM team_playtypes GROUP BY season, season_type, team_id
