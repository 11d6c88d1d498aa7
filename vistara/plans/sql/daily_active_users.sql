-- Daily distinct user-else-installation per market without arbitrage traffic.
SELECT market, base_date, COUNT(DISTINCT COALESCE(user_id, installation_id)) AS users
FROM screen_views WHERE is_arbitrage_traffic = FALSE
GROUP BY market, base_date
