-- uses: user_identity
SELECT i.user_id, md5(i.user_id) AS global_user_id, i.account_id, i.contact_id, i.match_method,
       regexp_replace(u.email, '^([^@])(?:[^@]*([^@]))?@', '\1***\2@') AS masked_email,
       md5(lower(trim(u.email, ' '))) AS hashed_email, left(c.first_name, 1) || '***' AS first_name,
       left(c.last_name, 1) || '***' AS last_name, c.job_title, u.role AS user_role,
       u.activated_at IS NOT NULL AS is_activated,
       u.last_seen_at >= max(u.last_seen_at) OVER () - INTERVAL 720 HOURS AS is_active_last_30d
FROM user_identity i
JOIN app_users u ON u.id = i.user_id
LEFT JOIN stage_contacts c ON c.contact_id = i.contact_id
