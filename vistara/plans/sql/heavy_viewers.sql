-- Prefixed users with at least 14,400 seconds on 'ott' in the 7 days after 2024-09-08.
SELECT user_id, CAST(SUM(total_duration_sec) AS BIGINT) AS duration
FROM video_views
WHERE device_platform = 'ott'
  AND user_id LIKE 'DE-%'
  AND base_date > DATE '2024-09-15' - INTERVAL 7 DAY
GROUP BY user_id
HAVING SUM(total_duration_sec) >= 14400
