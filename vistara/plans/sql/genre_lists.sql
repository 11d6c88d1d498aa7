-- Sorted, comma-separated distinct genres per asset.
WITH genre_list AS (
  SELECT asset_id, COALESCE(string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name), '') AS genre_list
  FROM asset_genres GROUP BY asset_id
)
SELECT asset_id, genre_list FROM genre_list
