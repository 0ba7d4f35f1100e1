SELECT id AS user_id, workspace_id, email, lower(trim(email, ' ')) AS normalized_email, role AS user_role,
       created_at, invited_at, activated_at, last_seen_at
FROM app_users
