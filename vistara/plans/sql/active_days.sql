-- Distinct days with a screen view from 2024-09-01 on, per user.
SELECT user_id, COUNT(DISTINCT base_date) AS active_days_last_14d FROM screen_views
WHERE base_date >= DATE '2024-09-15' - INTERVAL 14 DAY
GROUP BY user_id
