-- Per day and entry screen, sessions starting there.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY installation_id, session_id ORDER BY ingested_at, seq) AS rn
  FROM screen_views
)
SELECT base_date, screen_name, COUNT(*) AS sessions FROM ranked WHERE rn = 1 GROUP BY base_date, screen_name
