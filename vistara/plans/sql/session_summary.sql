-- One row per session: first row's market and screen, span, distinct screens and users.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY installation_id, session_id ORDER BY ingested_at, seq) AS rn
  FROM screen_views
),
agg AS (
  SELECT installation_id, session_id, MIN(ingested_at) AS started_at, MAX(ingested_at) AS ended_at,
         COUNT(DISTINCT seq) AS screens, COUNT(DISTINCT user_id) AS users
  FROM screen_views GROUP BY installation_id, session_id
)
SELECT a.installation_id, a.session_id, r.market, a.started_at, a.ended_at, a.screens, a.users, r.screen_name AS entry_screen
FROM agg a JOIN ranked r
  ON a.installation_id IS NOT DISTINCT FROM r.installation_id AND a.session_id IS NOT DISTINCT FROM r.session_id AND r.rn = 1
