-- uses: icp_score
WITH counted AS (
    SELECT workspace_id,
           CASE WHEN event_name IN ('project_created', 'task_completed') THEN 'Core Features'
                WHEN event_name IN ('git_integration_connected', 'api_key_generated', 'ai_prioritization_used')
                    THEN 'Advanced Features'
                WHEN event_name IN ('user_invited', 'role_changed') THEN 'Admin Features'
                ELSE 'General Usage' END AS feature_category,
           date_trunc('week', occurred_at)::DATE AS usage_week,
           count(DISTINCT id) AS total_events, count(DISTINCT occurred_at::DATE) AS active_days
    FROM product_events WHERE workspace_id IS NOT NULL GROUP BY ALL
)
SELECT md5(concat_ws('-', workspace_id, feature_category, usage_week)) AS usage_id, counted.*, account_id,
       account_segment
FROM counted LEFT JOIN icp_score USING (workspace_id)
