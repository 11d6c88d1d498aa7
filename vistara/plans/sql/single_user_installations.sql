-- Installations with exactly one logged-in user on non-arbitrage rows after 2023-12-31.
WITH per_installation AS (
  SELECT installation_id, COUNT(DISTINCT user_id) AS users FROM screen_views
  WHERE base_date > DATE '2023-12-31' AND is_arbitrage_traffic = FALSE
  GROUP BY installation_id
)
SELECT COUNT(*) AS installations FROM per_installation WHERE users = 1
