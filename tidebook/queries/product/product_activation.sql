-- uses: user_dimension, product_summary
WITH people AS (
    SELECT account_id, count(*) AS everyone, count(*) FILTER (is_activated) AS activated,
           count(*) FILTER (is_active_last_30d) AS active
    FROM user_dimension GROUP BY account_id
)
SELECT account_id, workspace_id, coalesce(everyone, 0) AS total_users, coalesce(activated, 0) AS activated_users,
       coalesce(active, 0) AS active_users_last_30d, coalesce(activated / everyone, 0) AS activation_rate,
       is_pql IS TRUE AS is_pql, has_connected_git IS TRUE AS has_connected_git,
       has_started_sprint IS TRUE AS has_started_sprint, coalesce(total_product_events, 0) AS total_product_events,
       w.created_at AS workspace_created_at, w.trial_ended_at, w.converted_at IS NOT NULL AS is_converted,
       (NOT is_converted AND w.trial_ended_at < '2025-06-30 07:00:00+00') IS TRUE AS is_trial_expired_no_convert
FROM account_spine
LEFT JOIN people USING (account_id)
LEFT JOIN product_summary USING (workspace_id)
LEFT JOIN app_workspaces w ON w.id = workspace_id
