-- Installations by number of logged-in users on non-arbitrage rows after 2022-12-31.
WITH per_installation AS (
  SELECT installation_id, COUNT(DISTINCT user_id) AS users FROM screen_views
  WHERE base_date > DATE '2022-12-31' AND is_arbitrage_traffic = FALSE
  GROUP BY installation_id
)
SELECT CASE WHEN users > 1 THEN 'greater than 1' WHEN users = 1 THEN 'equal to 1' ELSE 'weird' END AS category,
       COUNT(*) AS installations
FROM per_installation GROUP BY 1
