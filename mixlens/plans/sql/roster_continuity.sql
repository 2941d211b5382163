-- Minutes by kept, moved and new players per team and regular season, with the change in wins.
WITH p AS (
  SELECT *, substr(season, 1, 4)::INT AS year FROM player_seasons WHERE season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, player_id, team_id ORDER BY loaded_at DESC) = 1
), w AS (
  SELECT team_id, substr(season, 1, 4)::INT AS year, w FROM team_seasons WHERE season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY loaded_at DESC) = 1
), k AS (
  SELECT *, CASE WHEN EXISTS (FROM p b WHERE b.player_id = p.player_id AND b.year = p.year - 1 AND b.team_id = p.team_id) THEN 'returning'
                 WHEN EXISTS (FROM p b WHERE b.player_id = p.player_id AND b.year = p.year - 1) THEN 'moved' ELSE 'new' END AS kind
  FROM p
), t AS (
  SELECT season, year, team_id, count(*) AS players, nullif(sum(min), 0) AS total,
    coalesce(sum(min) FILTER (kind = 'returning'), 0) AS kept, coalesce(sum(min) FILTER (kind = 'moved'), 0) AS moved,
    coalesce(sum(min) FILTER (kind = 'new'), 0) AS fresh
  FROM k GROUP BY ALL
)
SELECT season, t.team_id, players, kept / total AS returning_share, moved / total AS moved_share, fresh / total AS new_share,
  a.w - b.w AS wins_change
FROM t LEFT JOIN w a ON a.team_id = t.team_id AND a.year = t.year LEFT JOIN w b ON b.team_id = t.team_id AND b.year = t.year - 1
WHERE EXISTS (FROM t o WHERE o.team_id = t.team_id AND o.year = t.year - 1)
