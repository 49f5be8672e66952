SELECT user_name,
    if(user_name IN (SELECT full_name FROM store_users), 'not_administrator', 'no_account')
        AS reason,
    count(*) AS entry_count, count(DISTINCT article) AS article_count,
    min(action_time) AS first_time, max(action_time) AS last_time
FROM product_logs
WHERE user_name <> 'admin' AND user_name NOT IN (
    SELECT full_name FROM store_users JOIN store_roles USING (role_id)
    WHERE role_name = 'Администратор')
GROUP BY user_name
