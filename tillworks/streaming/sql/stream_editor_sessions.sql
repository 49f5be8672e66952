WITH marked AS (
    SELECT *, coalesce(
        action_time > lag(action_time) OVER (PARTITION BY user_name ORDER BY action_time)
            + INTERVAL 30 MINUTE, true) AS opens
    FROM product_logs WHERE action_time IS NOT NULL AND user_name <> 'admin'
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_name ORDER BY action_time) AS session
    FROM marked
)
SELECT user_name, min(action_time) AS session_start, max(action_time) AS session_end,
    count(*) AS entry_count, count(*) FILTER (action = 'Удаление') AS deletions,
    count(DISTINCT article) AS article_count
FROM numbered
GROUP BY user_name, session
