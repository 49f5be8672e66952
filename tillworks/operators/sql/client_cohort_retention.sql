WITH dated AS (
    SELECT *, min(order_date) OVER (PARTITION BY user_id) AS first_day
    FROM sales JOIN store_users USING (user_id) WHERE order_date IS NOT NULL
), cells AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month,
        date_diff('month', first_day, order_date) AS months_since,
        count(DISTINCT user_id) AS active_clients, sum(revenue) AS revenue
    FROM dated GROUP BY ALL
), sizes AS (
    SELECT strftime(first_day, '%Y-%m') AS cohort_month, count(DISTINCT user_id) AS cohort_size
    FROM dated GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_clients,
    active_clients / cohort_size AS retention, revenue
FROM cells JOIN sizes USING (cohort_month)
