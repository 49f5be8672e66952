SELECT *, NULL::BIGINT AS last_seq FROM products
UNION ALL BY NAME
SELECT * EXCLUDE (seq, change_type, user_name, action_time, fault), seq AS last_seq
FROM screened_changes ANTI JOIN products USING (article)
WHERE change_type = 'insert' AND fault IS NULL
QUALIFY seq = min(seq) OVER (PARTITION BY article)
