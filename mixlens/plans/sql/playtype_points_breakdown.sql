-- Points per 100 possessions that a team gains on its league by its mix of play types and by scoring within them.
WITH s AS (
  SELECT season, season_type, team_id, lower(type_grouping) AS side, lower(trim(play_type)) || '_' || lower(type_grouping) AS category, poss, pts
  FROM team_playtypes
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id, category ORDER BY loaded_at DESC) = 1
), h AS (
  SELECT team_id, min(league_id) AS league_id FROM teams GROUP BY ALL HAVING min(league_id) IS NOT NULL
), r AS (SELECT * FROM s JOIN h USING (team_id) WHERE poss > 0 AND NOT isnan(poss)
), k AS (
  SELECT season, season_type, league_id, side, category, sum(poss) AS kp, sum(pts) AS kt FROM r GROUP BY ALL
), c AS (
  SELECT *, kt / kp AS kv, sum(kp) OVER g AS ap, sum(kt) OVER g / sum(kp) OVER g AS av
  FROM k WINDOW g AS (PARTITION BY season, season_type, league_id, side)
), t AS (SELECT season, season_type, league_id, side, team_id, sum(poss) AS tp FROM r GROUP BY ALL)
SELECT t.season, t.season_type, t.team_id, c.category, coalesce(r.poss / tp, 0) AS share,
  100 * (coalesce(r.poss / tp, 0) - kp / ap) * (kv - av) AS mix_effect,
  coalesce(100 * r.poss / tp * (r.pts / r.poss - kv), 0) AS scoring_effect
FROM t JOIN c USING (season, season_type, league_id, side)
LEFT JOIN r ON r.season = t.season AND r.season_type = t.season_type AND r.team_id = t.team_id AND r.category = c.category
