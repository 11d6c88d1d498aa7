WITH active AS (
    SELECT DISTINCT unnest([market, NULL]) AS market, coalesce(user_id, installation_id) AS person, base_date
    FROM screen_views WHERE is_arbitrage_traffic = FALSE AND coalesce(user_id, installation_id) IS NOT NULL
), days AS (
    SELECT market, CAST(unnest(generate_series(min(base_date), max(base_date), INTERVAL 1 DAY)) AS DATE) AS day FROM active GROUP BY market
)
SELECT d.market, d.day,
    count(DISTINCT a.person) FILTER (a.base_date = d.day) AS users_1d,
    count(DISTINCT a.person) FILTER (a.base_date > d.day - 7) AS users_7d,
    count(DISTINCT a.person) AS users_30d
FROM days d LEFT JOIN active a ON a.market IS NOT DISTINCT FROM d.market AND a.base_date BETWEEN d.day - 29 AND d.day
GROUP BY d.market, d.day
