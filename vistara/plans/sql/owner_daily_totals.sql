-- Per day and content owner: views, playbacks, watch time and ads.
SELECT base_date, content_owner, COUNT(*) AS views, COUNT(DISTINCT entitlement_id) AS playbacks,
       CAST(SUM(total_duration_sec) AS BIGINT) AS watch_time_sec,
       CAST(SUM(started_ads_preroll) + SUM(started_ads_midroll) AS BIGINT) AS ads
FROM video_views GROUP BY base_date, content_owner
