-- Tracker counts before and after resolution stacked with the warehouse count.
WITH pairs AS (
  SELECT DISTINCT market, user_id, device_id FROM tracker_views WHERE user_id IS NOT NULL
),
stitched AS (
  SELECT t.market, t.event_time, t.distinct_id, COALESCE(p.user_id, t.user_id, t.device_id) AS resolved_id
  FROM tracker_views t
  LEFT JOIN pairs p ON t.market = p.market AND t.device_id = p.device_id
)
SELECT market, last_day(event_time) AS month, 'tracker' AS source,
       COUNT(DISTINCT distinct_id) AS users_before, COUNT(DISTINCT resolved_id) AS users_after
FROM stitched GROUP BY market, last_day(event_time)
UNION ALL
SELECT market, last_day(base_date), 'warehouse', CAST(NULL AS BIGINT),
       COUNT(DISTINCT COALESCE(user_id, installation_id))
FROM screen_views
WHERE base_date > DATE '2024-03-31' AND is_arbitrage_traffic = FALSE
GROUP BY market, last_day(base_date)
ORDER BY market, month, source
