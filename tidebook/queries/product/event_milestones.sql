SELECT workspace_id, count(*) AS total_product_events, max(occurred_at) AS last_activity_at,
       count(*) FILTER (event_name = 'git_integration_connected') > 0 AS has_connected_git,
       count(*) FILTER (event_name = 'sprint_started') > 0 AS has_started_sprint,
       count(*) FILTER (event_name = 'ai_prioritization_used') > 0 AS has_used_ai,
       has_connected_git AND has_started_sprint AS is_pql
FROM product_events
WHERE workspace_id IS NOT NULL
GROUP BY workspace_id
