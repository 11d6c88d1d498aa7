-- Highlight-show assets keyed by media id, else guide id.
WITH highlight_shows AS (
  SELECT COALESCE(media_id, epg_id) AS key, show_title FROM assets
  WHERE lower(show_title) LIKE '%große show%'
     OR lower(show_title) LIKE '%top 1% quiz%'
     OR lower(show_title) LIKE '%kochduell%'
     OR lower(show_title) LIKE '%inselträume%'
     OR lower(show_title) LIKE '%sam''s garage%'
)
SELECT key, show_title FROM highlight_shows
