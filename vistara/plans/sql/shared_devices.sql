-- Tracker devices with two or more logged-in users.
SELECT market, device_id, COUNT(DISTINCT user_id) AS users, COUNT(*) AS events,
       MIN(event_time) AS first_event, MAX(event_time) AS last_event
FROM tracker_views WHERE device_id IS NOT NULL
GROUP BY market, device_id HAVING COUNT(DISTINCT user_id) >= 2
