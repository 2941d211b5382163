-- Per player feed: rows in, distinct keys, exact re-deliveries, superseded revisions and late current rows.
WITH feeds AS (
  SELECT 'player_seasons' AS family, (SELECT count(*) FROM player_seasons) AS rows_in,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM player_seasons)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT DISTINCT season, season_type, player_id, team_id FROM player_seasons)) AS keys,
    (SELECT count(*) FROM (SELECT season, max(loaded_at) AS l FROM player_seasons GROUP BY season, season_type, player_id, team_id)
      WHERE l > make_timestamp(substr(season, 1, 4)::INT + 1, 10, 1, 0, 0, 0)) AS late
  UNION ALL SELECT 'player_usage', (SELECT count(*) FROM player_usage),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM player_usage)),
    (SELECT count(*) FROM (SELECT DISTINCT season, season_type, player_id, team_id FROM player_usage)),
    (SELECT count(*) FROM (SELECT season, max(loaded_at) AS l FROM player_usage GROUP BY season, season_type, player_id, team_id)
      WHERE l > make_timestamp(substr(season, 1, 4)::INT + 1, 10, 1, 0, 0, 0))
  UNION ALL SELECT 'player_advanced', (SELECT count(*) FROM player_advanced),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM player_advanced)),
    (SELECT count(*) FROM (SELECT DISTINCT season, season_type, player_id, team_id FROM player_advanced)),
    (SELECT count(*) FROM (SELECT season, max(loaded_at) AS l FROM player_advanced GROUP BY season, season_type, player_id, team_id)
      WHERE l > make_timestamp(substr(season, 1, 4)::INT + 1, 10, 1, 0, 0, 0))
  UNION ALL SELECT 'player_misc', (SELECT count(*) FROM player_misc),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM player_misc)),
    (SELECT count(*) FROM (SELECT DISTINCT season, season_type, player_id, team_id FROM player_misc)),
    (SELECT count(*) FROM (SELECT season, max(loaded_at) AS l FROM player_misc GROUP BY season, season_type, player_id, team_id)
      WHERE l > make_timestamp(substr(season, 1, 4)::INT + 1, 10, 1, 0, 0, 0))
  UNION ALL SELECT 'player_scoring', (SELECT count(*) FROM player_scoring),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM player_scoring)),
    (SELECT count(*) FROM (SELECT DISTINCT season, season_type, player_id, team_id FROM player_scoring)),
    (SELECT count(*) FROM (SELECT season, max(loaded_at) AS l FROM player_scoring GROUP BY season, season_type, player_id, team_id)
      WHERE l > make_timestamp(substr(season, 1, 4)::INT + 1, 10, 1, 0, 0, 0))
)
SELECT family, rows_in::BIGINT AS rows_in, keys::BIGINT AS keys, (rows_in - distinct_rows)::BIGINT AS redelivered,
       (distinct_rows - keys)::BIGINT AS superseded, late::BIGINT AS late
FROM feeds
