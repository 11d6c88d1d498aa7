-- Users with a sign-up at or after 2024-09-01 00:00.
SELECT distinct_id AS user_id, TRUE AS new_user_last_14d FROM account_created
WHERE created_at >= CAST(DATE '2024-09-15' - INTERVAL 14 DAY AS TIMESTAMP)
GROUP BY distinct_id
