WITH chained AS (
    SELECT *, lead(log_id) OVER (PARTITION BY article ORDER BY log_id) AS next_id
    FROM product_logs WHERE article IS NOT NULL
), pairs AS (
    SELECT a.log_id, b.log_id AS merged_log_id, b.user_name AS person
    FROM chained a JOIN product_logs b ON b.log_id = a.next_id
    WHERE a.action IN ('Добавление', 'Изменение') AND b.action = a.action
      AND a.user_name = 'admin' AND b.user_name <> 'admin' AND coalesce(b.details, '') = ''
      AND b.action_time BETWEEN a.action_time AND a.action_time + INTERVAL 60 SECOND
)
SELECT log_id, merged_log_id, action, article, product_name,
    coalesce(person, user_name) AS user_name, details, action_time
FROM product_logs LEFT JOIN pairs USING (log_id)
WHERE log_id NOT IN (SELECT merged_log_id FROM pairs)
