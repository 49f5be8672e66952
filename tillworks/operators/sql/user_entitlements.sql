SELECT user_id, login, full_name, role_name, true AS can_view, true AS can_filter,
    role_name IN ('Менеджер', 'Администратор') AS can_search, role_name = 'Менеджер' AS can_order,
    role_name = 'Администратор' AS can_edit, role_name = 'Администратор' AS can_audit
FROM store_users JOIN store_roles USING (role_id)
