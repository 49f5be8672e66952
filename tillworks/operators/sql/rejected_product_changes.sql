SELECT seq, change_type, article, user_name,
    coalesce(fault, if(change_type = 'insert', 'article_exists', 'article_unknown')) AS reason
FROM screened_changes ANTI JOIN accepted_changes USING (seq)
