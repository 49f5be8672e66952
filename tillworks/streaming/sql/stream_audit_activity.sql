SELECT date_trunc('hour', action_time) AS hour_start, action, count(*) AS entry_count,
    count(*) FILTER (user_name <> 'admin') AS named_entries,
    count(DISTINCT article) AS article_count
FROM product_logs
WHERE action_time IS NOT NULL
GROUP BY ALL
