-- Per event day: rows, rows ingested on a later day and the largest delay in days.
SELECT base_date, COUNT(*) AS rows,
       COUNT(CASE WHEN CAST(ingested_at AS DATE) > base_date THEN 1 END) AS late_rows,
       CAST(COALESCE(MAX(GREATEST(date_diff('day', base_date, CAST(ingested_at AS DATE)), 0)), 0) AS INTEGER) AS max_delay_days
FROM screen_views GROUP BY base_date
