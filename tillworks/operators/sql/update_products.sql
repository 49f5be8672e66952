WITH updated AS (
    SELECT * EXCLUDE (seq, change_type, user_name, action_time, fault), seq AS last_seq
    FROM screened_changes SEMI JOIN products USING (article)
    WHERE change_type = 'update' AND fault IS NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY article)
)
SELECT * FROM updated
UNION ALL BY NAME
SELECT * FROM products ANTI JOIN updated USING (article)
