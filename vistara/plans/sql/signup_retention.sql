WITH cohort AS (
    SELECT distinct_id, last_day(min(created_at)) AS signup_month FROM account_created WHERE created_at IS NOT NULL GROUP BY distinct_id
)
SELECT c.signup_month, last_day(s.base_date) AS active_month, count(DISTINCT c.distinct_id) AS active_users,
    (SELECT count(*) FROM cohort o WHERE o.signup_month = c.signup_month) AS signed_up
FROM cohort c JOIN screen_views s ON s.user_id = c.distinct_id
WHERE last_day(s.base_date) >= c.signup_month
GROUP BY ALL
