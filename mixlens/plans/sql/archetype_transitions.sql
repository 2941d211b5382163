-- Moves of players between archetypes from one regular season to the next.
WITH u AS (
  SELECT * FROM player_usage
  QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id, team_id ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT season, season_type, player_id, team_id, gp,
         CASE WHEN isnan(pct_fg3m) THEN NULL ELSE pct_fg3m END AS fg3m,
         CASE WHEN isnan(pct_fgm) THEN NULL ELSE pct_fgm END AS fgm,
         CASE WHEN isnan(pct_stl) THEN NULL ELSE pct_stl END AS stl,
         CASE WHEN isnan(pct_blk) THEN NULL ELSE pct_blk END AS blk,
         CASE WHEN isnan(pct_oreb) THEN NULL ELSE pct_oreb END AS oreb,
         CASE WHEN isnan(pct_dreb) THEN NULL ELSE pct_dreb END AS dreb,
         CASE WHEN isnan(pct_ast) THEN NULL ELSE pct_ast END AS ast
  FROM u
), t AS (
  SELECT season, season_type,
         quantile_cont(fg3m, 0.75) AS t_fg3m, quantile_cont(fgm, 0.75) AS t_fgm,
         quantile_cont(stl, 0.75) AS t_stl, quantile_cont(blk, 0.75) AS t_blk,
         quantile_cont(oreb, 0.75) AS t_oreb, quantile_cont(dreb, 0.75) AS t_dreb,
         quantile_cont(ast, 0.75) AS t_ast
  FROM c GROUP BY season, season_type
), f AS (
  SELECT c.*,
         coalesce(fg3m >= t_fg3m, false) AS sh, coalesce(fgm >= t_fgm, false) AS sl,
         coalesce(stl >= t_stl, false) OR coalesce(blk >= t_blk, false) AS de,
         coalesce(oreb >= t_oreb, false) OR coalesce(dreb >= t_dreb, false) AS rb,
         coalesce(ast >= t_ast, false) AS pm
  FROM c JOIN t USING (season, season_type)
), a AS (
  SELECT season, substr(season, 1, 4)::INT AS year, player_id,
    CASE WHEN sh AND sl THEN 'Offensive' WHEN de AND rb THEN 'Anchor'
         WHEN pm AND (sh OR sl) THEN 'Offensive Playmaker' WHEN de AND (sh OR sl) THEN 'Two-Way'
         WHEN sh THEN 'Shooter' WHEN sl THEN 'Slasher' WHEN de THEN 'Defensive'
         WHEN rb THEN 'Rebounder/Big' WHEN pm THEN 'Playmaker' ELSE 'Other' END AS archetype
  FROM f WHERE season_type = 'Regular Season'
  QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY gp DESC, team_id) = 1
), m AS (
  SELECT a.season, a.archetype AS from_archetype, b.archetype AS to_archetype, count(*) AS players
  FROM a JOIN a b ON a.player_id = b.player_id AND b.year = a.year + 1 GROUP BY ALL
)
SELECT *, players / sum(players) OVER (PARTITION BY season, from_archetype) AS share FROM m
