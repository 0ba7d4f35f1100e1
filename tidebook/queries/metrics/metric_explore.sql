-- uses: weekly_feature_usage
SELECT account_id, feature_category, sum(total_events)::BIGINT AS sum_feature_events,
       avg(total_events) AS avg_weekly_events, avg(active_days) AS avg_active_days,
       (row_number() OVER (ORDER BY sum(total_events) DESC, account_id, feature_category))::INT AS sort_position
FROM weekly_feature_usage
WHERE usage_week BETWEEN '2024-06-30' AND '2025-06-30'
  AND workspace_id IN (SELECT workspace_id FROM account_spine WHERE lower(industry) = 'fintech')
GROUP BY account_id, feature_category
QUALIFY sort_position <= 500
