-- One row per (playback, user, asset).
SELECT entitlement_id, user_id, asset_id, COUNT(*) AS segments, CAST(SUM(total_duration_sec) AS BIGINT) AS watch_time_sec,
       MIN(base_date) AS first_date, MAX(base_date) AS last_date
FROM video_views WHERE entitlement_id IS NOT NULL
GROUP BY entitlement_id, user_id, asset_id
