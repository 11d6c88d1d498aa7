-- Exact numeric summary of three view-table columns, quartiles interpolated linearly.
SELECT 'total_duration_sec' AS column_name, COUNT(total_duration_sec) AS count, AVG(total_duration_sec) AS mean,
       STDDEV_SAMP(total_duration_sec) AS stddev, CAST(MIN(total_duration_sec) AS DOUBLE) AS min,
       quantile_cont(total_duration_sec, 0.25) AS q1, quantile_cont(total_duration_sec, 0.5) AS median,
       quantile_cont(total_duration_sec, 0.75) AS q3, CAST(MAX(total_duration_sec) AS DOUBLE) AS max
FROM video_views
UNION ALL
SELECT 'started_ads_preroll', COUNT(started_ads_preroll), AVG(started_ads_preroll), STDDEV_SAMP(started_ads_preroll),
       CAST(MIN(started_ads_preroll) AS DOUBLE), quantile_cont(started_ads_preroll, 0.25), quantile_cont(started_ads_preroll, 0.5),
       quantile_cont(started_ads_preroll, 0.75), CAST(MAX(started_ads_preroll) AS DOUBLE)
FROM video_views
UNION ALL
SELECT 'started_ads_midroll', COUNT(started_ads_midroll), AVG(started_ads_midroll), STDDEV_SAMP(started_ads_midroll),
       CAST(MIN(started_ads_midroll) AS DOUBLE), quantile_cont(started_ads_midroll, 0.25), quantile_cont(started_ads_midroll, 0.5),
       quantile_cont(started_ads_midroll, 0.75), CAST(MAX(started_ads_midroll) AS DOUBLE)
FROM video_views
