-- Logged-in (market, user, device) pairs with the time first seen.
SELECT market, user_id, device_id, MIN(event_time) AS first_seen
FROM tracker_views WHERE user_id IS NOT NULL
GROUP BY market, user_id, device_id
