-- Unusable consent messages with the reason, once per log offset.
WITH raw AS (
  SELECT seq, record_content,
    CASE WHEN json_valid(record_content) AND json_type(record_content) = 'OBJECT' THEN CAST(record_content AS JSON) END AS j
  FROM consent_log
),
parsed AS (
  SELECT seq, record_content, j IS NOT NULL AS is_object,
    json_extract_string(j, '$.user_id') AS raw_user_id,
    trim(json_extract_string(j, '$.user_id')) AS user_id,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.ingestion_time'),
           '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z)')
         THEN try_cast(regexp_replace(json_extract_string(j, '$.ingestion_time'), 'Z$', '') AS TIMESTAMP) END AS ingestion_time,
    json_extract_string(j, '$.device_platform') AS device_platform,
    json_extract_string(j, '$.url') AS url,
    CASE WHEN json_type(j, '$.amazon_audiences') = 'BOOLEAN' THEN CAST(json_extract(j, '$.amazon_audiences') AS BOOLEAN) END AS amazon_audiences,
    CASE WHEN json_type(j, '$.google_ads_audiences') = 'BOOLEAN' THEN CAST(json_extract(j, '$.google_ads_audiences') AS BOOLEAN) END AS google_ads_audiences,
    CASE WHEN json_type(j, '$.google_enhanced_audiences') = 'BOOLEAN' THEN CAST(json_extract(j, '$.google_enhanced_audiences') AS BOOLEAN) END AS google_enhanced_audiences,
    CASE WHEN json_type(j, '$.meta_custom_audiences') = 'BOOLEAN' THEN CAST(json_extract(j, '$.meta_custom_audiences') AS BOOLEAN) END AS meta_custom_audiences,
    CASE WHEN json_type(j, '$.braze') = 'BOOLEAN' THEN CAST(json_extract(j, '$.braze') AS BOOLEAN) END AS braze,
    CASE WHEN json_type(j, '$.hightouch') = 'BOOLEAN' THEN CAST(json_extract(j, '$.hightouch') AS BOOLEAN) END AS hightouch
  FROM raw
),
classified AS (
  SELECT DISTINCT seq, record_content,
    CASE WHEN NOT is_object THEN 'unparseable'
         WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
         WHEN ingestion_time IS NULL THEN 'bad_time' END AS reason
  FROM parsed
)
SELECT seq, record_content, reason FROM classified WHERE reason IS NOT NULL
