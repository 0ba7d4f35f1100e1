-- uses: pql_intent, trial_conversion
WITH cells(chart, label, metrics, amounts) AS (
    SELECT 'activation_funnel', 'all', ['total_users', 'activated_users'],
           [ifnull(sum(total_users), 0), ifnull(sum(activated_users), 0)]
    FROM product_activation
    UNION ALL SELECT 'intent_tiers', intent_tier, ['workspaces'], [count(DISTINCT workspace_id)]
              FROM pql_intent GROUP BY 2
    UNION ALL SELECT 'trials_at_risk', workspace_id, ['at_risk_trials', 'trials'], [is_trial_at_risk::INT, 1]
              FROM trial_conversion
)
SELECT chart, label, unnest(metrics) AS metric, sort_position, unnest(amounts)::DOUBLE AS metric_value
FROM (SELECT *, (row_number() OVER (PARTITION BY chart ORDER BY amounts[1] DESC, label))::INT AS sort_position
FROM cells)
WHERE sort_position <= 500
