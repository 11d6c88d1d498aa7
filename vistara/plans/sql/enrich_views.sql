-- Views after 2024-06-30 with genre list and highlight weight.
WITH highlight_shows AS (
  SELECT COALESCE(media_id, epg_id) AS key, show_title FROM assets
  WHERE lower(show_title) LIKE '%große show%'
     OR lower(show_title) LIKE '%top 1% quiz%'
     OR lower(show_title) LIKE '%kochduell%'
     OR lower(show_title) LIKE '%inselträume%'
     OR lower(show_title) LIKE '%sam''s garage%'
),
genre_list AS (
  SELECT asset_id, COALESCE(string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name), '') AS genre_list
  FROM asset_genres GROUP BY asset_id
),
hk AS (
  SELECT key, COUNT(*) AS n FROM highlight_shows WHERE key IS NOT NULL GROUP BY key
)
SELECT v.user_id, v.entitlement_id, v.total_duration_sec, v.content_owner, v.media_id, v.epg_id, v.livestream_type,
  v.started_ads_preroll, v.started_ads_midroll, v.asset_id, v.base_date, v.device_platform, g.genre_list,
  CAST(GREATEST(COALESCE(m.n, 0), 1) * GREATEST(COALESCE(e.n, 0), 1) AS BIGINT) AS highlight_weight,
  COALESCE(m.n, 0) + COALESCE(e.n, 0) > 0 AS is_highlight
FROM video_views v
LEFT JOIN genre_list g ON v.asset_id = g.asset_id
LEFT JOIN hk m ON v.media_id = m.key
LEFT JOIN hk e ON v.epg_id = e.key
WHERE v.base_date > DATE '2024-06-30'
