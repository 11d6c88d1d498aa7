WITH watched AS (SELECT DISTINCT user_id, asset_id FROM video_views WHERE user_id IS NOT NULL),
viewers AS (SELECT asset_id, COUNT(*) AS n FROM watched GROUP BY asset_id),
pairs AS (
  SELECT a.asset_id, b.asset_id AS related_asset_id, COUNT(*) AS common_viewers
  FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.asset_id <> b.asset_id
  GROUP BY ALL
),
scored AS (
  SELECT p.*, p.common_viewers / (a.n + b.n - p.common_viewers) AS similarity
  FROM pairs p JOIN viewers a USING (asset_id) JOIN viewers b ON b.asset_id = p.related_asset_id
)
SELECT asset_id, ROW_NUMBER() OVER (PARTITION BY asset_id ORDER BY similarity DESC, related_asset_id) AS rank,
       related_asset_id, common_viewers, similarity
FROM scored
QUALIFY rank <= 10
