-- Factsheet totals of rule 'all' beside totals from the raw view rows, per user.
WITH f AS (
  SELECT user_id, MAX(total_video_views) AS factsheet_views, MAX(total_watchtime_sec) AS factsheet_watchtime
  FROM user_factsheet WHERE take_seconds_rule = 'all' AND user_id IS NOT NULL GROUP BY user_id
),
v AS (
  SELECT user_id, COUNT(*) AS view_rows, CAST(SUM(total_duration_sec) AS BIGINT) AS view_watchtime
  FROM video_views WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, f.factsheet_views, f.factsheet_watchtime, CAST(COALESCE(v.view_rows, 0) AS BIGINT) AS view_rows, v.view_watchtime
FROM f FULL OUTER JOIN v USING (user_id)
