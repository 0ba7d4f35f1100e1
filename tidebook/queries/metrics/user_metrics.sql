-- uses: user_dimension, icp_score
SELECT account_segment, user_role, count(*) AS total_users, count(*) FILTER (is_activated) AS activated_users,
       count(*) FILTER (is_active_last_30d) AS active_users_30d, activated_users / total_users AS user_activation_rate
FROM user_dimension
LEFT JOIN (SELECT DISTINCT ON (account_id) * FROM icp_score ORDER BY workspace_id) USING (account_id)
GROUP BY account_segment, user_role
