-- Team share rows (2024-25 regular season) with ratings and wins, keeping teams without ratings.
WITH k AS (
  SELECT team_id, lower(trim(play_type)) || '_' || lower(type_grouping) AS category, poss_pct, loaded_at
  FROM team_playtypes WHERE season = '2024-25' AND season_type = 'Regular Season'
), l AS (
  SELECT team_id, category, 100 * poss_pct AS share FROM k
  QUALIFY row_number() OVER (PARTITION BY team_id, category ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT team_id,
         coalesce(max(share) FILTER (WHERE category = 'isolation_offensive'), 0) AS isolation_offensive,
         coalesce(max(share) FILTER (WHERE category = 'transition_offensive'), 0) AS transition_offensive,
         coalesce(max(share) FILTER (WHERE category = 'prballhandler_offensive'), 0) AS prballhandler_offensive,
         coalesce(max(share) FILTER (WHERE category = 'prrollman_offensive'), 0) AS prrollman_offensive,
         coalesce(max(share) FILTER (WHERE category = 'postup_offensive'), 0) AS postup_offensive,
         coalesce(max(share) FILTER (WHERE category = 'spotup_offensive'), 0) AS spotup_offensive,
         coalesce(max(share) FILTER (WHERE category = 'handoff_offensive'), 0) AS handoff_offensive,
         coalesce(max(share) FILTER (WHERE category = 'cut_offensive'), 0) AS cut_offensive,
         coalesce(max(share) FILTER (WHERE category = 'offscreen_offensive'), 0) AS offscreen_offensive,
         coalesce(max(share) FILTER (WHERE category = 'misc_offensive'), 0) AS misc_offensive,
         coalesce(max(share) FILTER (WHERE category = 'isolation_defensive'), 0) AS isolation_defensive,
         coalesce(max(share) FILTER (WHERE category = 'transition_defensive'), 0) AS transition_defensive,
         coalesce(max(share) FILTER (WHERE category = 'prballhandler_defensive'), 0) AS prballhandler_defensive,
         coalesce(max(share) FILTER (WHERE category = 'prrollman_defensive'), 0) AS prrollman_defensive,
         coalesce(max(share) FILTER (WHERE category = 'postup_defensive'), 0) AS postup_defensive,
         coalesce(max(share) FILTER (WHERE category = 'spotup_defensive'), 0) AS spotup_defensive,
         coalesce(max(share) FILTER (WHERE category = 'handoff_defensive'), 0) AS handoff_defensive,
         coalesce(max(share) FILTER (WHERE category = 'cut_defensive'), 0) AS cut_defensive,
         coalesce(max(share) FILTER (WHERE category = 'offscreen_defensive'), 0) AS offscreen_defensive,
         coalesce(max(share) FILTER (WHERE category = 'misc_defensive'), 0) AS misc_defensive
  FROM l GROUP BY team_id
), t AS (
  SELECT team_id, off_rating, def_rating, net_rating, w FROM team_seasons
  WHERE season = '2024-25' AND season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, season_type, team_id ORDER BY loaded_at DESC) = 1
)
SELECT m.team_id, t.off_rating, t.def_rating, t.net_rating, t.w, m.isolation_offensive, m.transition_offensive, m.prballhandler_offensive, m.prrollman_offensive, m.postup_offensive, m.spotup_offensive, m.handoff_offensive, m.cut_offensive, m.offscreen_offensive, m.misc_offensive, m.isolation_defensive, m.transition_defensive, m.prballhandler_defensive, m.prrollman_defensive, m.postup_defensive, m.spotup_defensive, m.handoff_defensive, m.cut_defensive, m.offscreen_defensive, m.misc_defensive
FROM m LEFT JOIN t USING (team_id)
