-- uses: event_milestones
WITH people AS (
    SELECT workspace_id, count(*) AS total_users, count(activated_at) AS activated_users,
           count(*) FILTER (last_seen_at + INTERVAL 720 HOURS >= (SELECT max(last_seen_at) FROM app_users))
               AS active_users_last_30d
    FROM app_users WHERE workspace_id IS NOT NULL GROUP BY workspace_id
)
SELECT people.*, activated_users / total_users AS activation_rate,
       coalesce(total_product_events, 0) AS total_product_events, last_activity_at,
       has_connected_git IS TRUE AS has_connected_git, has_started_sprint IS TRUE AS has_started_sprint,
       has_used_ai IS TRUE AS has_used_ai, is_pql IS TRUE AS is_pql,
       (last_activity_at + INTERVAL 720 HOURS < (SELECT max(occurred_at) FROM product_events)) IS NOT FALSE
           AS is_low_engagement
FROM people LEFT JOIN event_milestones USING (workspace_id)
