-- All, distinct and repeated rows of the ten source tables.
SELECT 'assets' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT asset_id, media_id, epg_id, show_title FROM assets)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT asset_id, media_id, epg_id, show_title FROM assets)) AS repeated_rows FROM assets
UNION ALL
SELECT 'asset_genres' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT asset_id, genre_name FROM asset_genres)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT asset_id, genre_name FROM asset_genres)) AS repeated_rows FROM asset_genres
UNION ALL
SELECT 'video_views' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, entitlement_id, total_duration_sec, content_owner, media_id, epg_id, livestream_type, started_ads_preroll, started_ads_midroll, asset_id, base_date, device_platform FROM video_views)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, entitlement_id, total_duration_sec, content_owner, media_id, epg_id, livestream_type, started_ads_preroll, started_ads_midroll, asset_id, base_date, device_platform FROM video_views)) AS repeated_rows FROM video_views
UNION ALL
SELECT 'consent_log' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT seq, record_content FROM consent_log)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT seq, record_content FROM consent_log)) AS repeated_rows FROM consent_log
UNION ALL
SELECT 'user_records' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT record_content FROM user_records)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT record_content FROM user_records)) AS repeated_rows FROM user_records
UNION ALL
SELECT 'user_factsheet' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, take_seconds_rule, total_video_views, total_watchtime_sec FROM user_factsheet)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, take_seconds_rule, total_video_views, total_watchtime_sec FROM user_factsheet)) AS repeated_rows FROM user_factsheet
UNION ALL
SELECT 'account_created' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT distinct_id, created_at FROM account_created)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT distinct_id, created_at FROM account_created)) AS repeated_rows FROM account_created
UNION ALL
SELECT 'screen_views' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT seq, market, user_id, installation_id, session_id, ingested_at, base_date, screen_name, is_arbitrage_traffic FROM screen_views)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT seq, market, user_id, installation_id, session_id, ingested_at, base_date, screen_name, is_arbitrage_traffic FROM screen_views)) AS repeated_rows FROM screen_views
UNION ALL
SELECT 'tracker_views' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT market, user_id, device_id, distinct_id, event_time FROM tracker_views)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT market, user_id, device_id, distinct_id, event_time FROM tracker_views)) AS repeated_rows FROM tracker_views
UNION ALL
SELECT 'passengers' AS table_name, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT row_id, survived, travel_class, full_name, sex, age, siblings_spouses, parents_children, ticket, fare, cabin, embarked FROM passengers)) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT row_id, survived, travel_class, full_name, sex, age, siblings_spouses, parents_children, ticket, fare, cabin, embarked FROM passengers)) AS repeated_rows FROM passengers
