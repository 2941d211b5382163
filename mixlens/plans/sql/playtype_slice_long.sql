-- Latest slice per team, season, type and category; shares in percent.
WITH k AS (
  SELECT season, season_type, team_id, lower(trim(play_type)) || '_' || lower(type_grouping) AS category,
         poss_pct, poss, ppp, loaded_at
  FROM team_playtypes
)
SELECT season, season_type, team_id, category, 100 * poss_pct AS share, poss, ppp FROM k
QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id, category ORDER BY loaded_at DESC) = 1
