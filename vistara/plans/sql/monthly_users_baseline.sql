-- Monthly distinct user-else-installation per market on non-arbitrage rows after 2024-03-31.
SELECT market, last_day(base_date) AS month, COUNT(DISTINCT COALESCE(user_id, installation_id)) AS users
FROM screen_views
WHERE base_date > DATE '2024-03-31' AND is_arbitrage_traffic = FALSE
GROUP BY market, last_day(base_date)
