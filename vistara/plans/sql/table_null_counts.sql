-- Rows, NULLs and distinct values of every column of the ten source tables.
SELECT 'assets' AS table_name, 'asset_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(asset_id) AS nulls, COUNT(DISTINCT asset_id) AS distinct_values FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'media_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(media_id) AS nulls, COUNT(DISTINCT media_id) AS distinct_values FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'epg_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(epg_id) AS nulls, COUNT(DISTINCT epg_id) AS distinct_values FROM assets
UNION ALL
SELECT 'assets' AS table_name, 'show_title' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(show_title) AS nulls, COUNT(DISTINCT show_title) AS distinct_values FROM assets
UNION ALL
SELECT 'asset_genres' AS table_name, 'asset_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(asset_id) AS nulls, COUNT(DISTINCT asset_id) AS distinct_values FROM asset_genres
UNION ALL
SELECT 'asset_genres' AS table_name, 'genre_name' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(genre_name) AS nulls, COUNT(DISTINCT genre_name) AS distinct_values FROM asset_genres
UNION ALL
SELECT 'video_views' AS table_name, 'user_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(user_id) AS nulls, COUNT(DISTINCT user_id) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'entitlement_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(entitlement_id) AS nulls, COUNT(DISTINCT entitlement_id) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'total_duration_sec' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(total_duration_sec) AS nulls, COUNT(DISTINCT total_duration_sec) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'content_owner' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(content_owner) AS nulls, COUNT(DISTINCT content_owner) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'media_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(media_id) AS nulls, COUNT(DISTINCT media_id) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'epg_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(epg_id) AS nulls, COUNT(DISTINCT epg_id) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'livestream_type' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(livestream_type) AS nulls, COUNT(DISTINCT livestream_type) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'started_ads_preroll' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(started_ads_preroll) AS nulls, COUNT(DISTINCT started_ads_preroll) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'started_ads_midroll' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(started_ads_midroll) AS nulls, COUNT(DISTINCT started_ads_midroll) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'asset_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(asset_id) AS nulls, COUNT(DISTINCT asset_id) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'base_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(base_date) AS nulls, COUNT(DISTINCT base_date) AS distinct_values FROM video_views
UNION ALL
SELECT 'video_views' AS table_name, 'device_platform' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(device_platform) AS nulls, COUNT(DISTINCT device_platform) AS distinct_values FROM video_views
UNION ALL
SELECT 'consent_log' AS table_name, 'seq' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(seq) AS nulls, COUNT(DISTINCT seq) AS distinct_values FROM consent_log
UNION ALL
SELECT 'consent_log' AS table_name, 'record_content' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(record_content) AS nulls, COUNT(DISTINCT record_content) AS distinct_values FROM consent_log
UNION ALL
SELECT 'user_records' AS table_name, 'record_content' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(record_content) AS nulls, COUNT(DISTINCT record_content) AS distinct_values FROM user_records
UNION ALL
SELECT 'user_factsheet' AS table_name, 'user_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(user_id) AS nulls, COUNT(DISTINCT user_id) AS distinct_values FROM user_factsheet
UNION ALL
SELECT 'user_factsheet' AS table_name, 'take_seconds_rule' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(take_seconds_rule) AS nulls, COUNT(DISTINCT take_seconds_rule) AS distinct_values FROM user_factsheet
UNION ALL
SELECT 'user_factsheet' AS table_name, 'total_video_views' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(total_video_views) AS nulls, COUNT(DISTINCT total_video_views) AS distinct_values FROM user_factsheet
UNION ALL
SELECT 'user_factsheet' AS table_name, 'total_watchtime_sec' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(total_watchtime_sec) AS nulls, COUNT(DISTINCT total_watchtime_sec) AS distinct_values FROM user_factsheet
UNION ALL
SELECT 'account_created' AS table_name, 'distinct_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(distinct_id) AS nulls, COUNT(DISTINCT distinct_id) AS distinct_values FROM account_created
UNION ALL
SELECT 'account_created' AS table_name, 'created_at' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(created_at) AS nulls, COUNT(DISTINCT created_at) AS distinct_values FROM account_created
UNION ALL
SELECT 'screen_views' AS table_name, 'seq' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(seq) AS nulls, COUNT(DISTINCT seq) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'market' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(market) AS nulls, COUNT(DISTINCT market) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'user_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(user_id) AS nulls, COUNT(DISTINCT user_id) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'installation_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(installation_id) AS nulls, COUNT(DISTINCT installation_id) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'session_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(session_id) AS nulls, COUNT(DISTINCT session_id) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'ingested_at' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(ingested_at) AS nulls, COUNT(DISTINCT ingested_at) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'base_date' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(base_date) AS nulls, COUNT(DISTINCT base_date) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'screen_name' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(screen_name) AS nulls, COUNT(DISTINCT screen_name) AS distinct_values FROM screen_views
UNION ALL
SELECT 'screen_views' AS table_name, 'is_arbitrage_traffic' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(is_arbitrage_traffic) AS nulls, COUNT(DISTINCT is_arbitrage_traffic) AS distinct_values FROM screen_views
UNION ALL
SELECT 'tracker_views' AS table_name, 'market' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(market) AS nulls, COUNT(DISTINCT market) AS distinct_values FROM tracker_views
UNION ALL
SELECT 'tracker_views' AS table_name, 'user_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(user_id) AS nulls, COUNT(DISTINCT user_id) AS distinct_values FROM tracker_views
UNION ALL
SELECT 'tracker_views' AS table_name, 'device_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(device_id) AS nulls, COUNT(DISTINCT device_id) AS distinct_values FROM tracker_views
UNION ALL
SELECT 'tracker_views' AS table_name, 'distinct_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(distinct_id) AS nulls, COUNT(DISTINCT distinct_id) AS distinct_values FROM tracker_views
UNION ALL
SELECT 'tracker_views' AS table_name, 'event_time' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(event_time) AS nulls, COUNT(DISTINCT event_time) AS distinct_values FROM tracker_views
UNION ALL
SELECT 'passengers' AS table_name, 'row_id' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(row_id) AS nulls, COUNT(DISTINCT row_id) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'survived' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(survived) AS nulls, COUNT(DISTINCT survived) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'travel_class' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(travel_class) AS nulls, COUNT(DISTINCT travel_class) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'full_name' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(full_name) AS nulls, COUNT(DISTINCT full_name) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'sex' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(sex) AS nulls, COUNT(DISTINCT sex) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'age' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(age) AS nulls, COUNT(DISTINCT age) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'siblings_spouses' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(siblings_spouses) AS nulls, COUNT(DISTINCT siblings_spouses) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'parents_children' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(parents_children) AS nulls, COUNT(DISTINCT parents_children) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'ticket' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(ticket) AS nulls, COUNT(DISTINCT ticket) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'fare' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(fare) AS nulls, COUNT(DISTINCT fare) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'cabin' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(cabin) AS nulls, COUNT(DISTINCT cabin) AS distinct_values FROM passengers
UNION ALL
SELECT 'passengers' AS table_name, 'embarked' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(embarked) AS nulls, COUNT(DISTINCT embarked) AS distinct_values FROM passengers
