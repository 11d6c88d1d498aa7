-- Non-NULL highlight keys on more than one asset.
WITH highlight_shows AS (
  SELECT COALESCE(media_id, epg_id) AS key, show_title FROM assets
  WHERE lower(show_title) LIKE '%große show%'
     OR lower(show_title) LIKE '%top 1% quiz%'
     OR lower(show_title) LIKE '%kochduell%'
     OR lower(show_title) LIKE '%inselträume%'
     OR lower(show_title) LIKE '%sam''s garage%'
)
SELECT key, COUNT(*) AS rows, COUNT(DISTINCT show_title) AS titles FROM highlight_shows
WHERE key IS NOT NULL GROUP BY key HAVING COUNT(*) > 1
