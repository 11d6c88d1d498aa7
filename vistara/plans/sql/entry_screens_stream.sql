-- Per day, sessions whose first row (earliest ingestion, then smallest seq) is on 'For You'.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY installation_id, session_id ORDER BY ingested_at, seq) AS rn
  FROM screen_views
)
SELECT base_date, COUNT(*) AS sessions FROM ranked
WHERE rn = 1 AND screen_name = 'For You'
GROUP BY base_date
