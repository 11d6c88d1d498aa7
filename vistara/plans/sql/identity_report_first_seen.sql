-- Monthly users when an event keeps its own user and an anonymous one takes the device's first user.
WITH pairs AS (
  SELECT market, user_id, device_id, MIN(event_time) AS first_seen
  FROM tracker_views WHERE user_id IS NOT NULL GROUP BY market, user_id, device_id
),
first_user AS (
  SELECT market, device_id, user_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY market, device_id ORDER BY first_seen, user_id) AS rn
    FROM pairs WHERE device_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT t.market, last_day(t.event_time) AS month,
       COUNT(DISTINCT t.distinct_id) AS users_before,
       COUNT(DISTINCT COALESCE(t.user_id, f.user_id, t.device_id)) AS users_after
FROM tracker_views t
LEFT JOIN first_user f ON t.market = f.market AND t.device_id = f.device_id
GROUP BY t.market, last_day(t.event_time)
