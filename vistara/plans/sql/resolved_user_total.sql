-- Distinct user-else-device over tracker rows with a device.
SELECT COUNT(DISTINCT COALESCE(user_id, device_id)) AS users FROM tracker_views WHERE device_id IS NOT NULL
