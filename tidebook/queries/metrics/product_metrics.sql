-- uses: pql_signals, trial_conversion
SELECT date_trunc('month', workspace_created_at)::DATE AS signup_month, count(a.workspace_id) AS total_workspaces,
       count(*) FILTER (a.is_pql) AS pql_workspaces, count(*) FILTER (a.is_converted) AS converted_workspaces,
       count(*) FILTER (intent_tier = 'HOT') AS hot_intent_count,
       count(*) FILTER (gtm_priority = 'MUST WIN') AS must_win_accounts, count(t.workspace_id) AS total_trials,
       count(*) FILTER (t.is_converted) AS converted_trials, count(*) FILTER (is_trial_at_risk) AS at_risk_trials,
       avg(activation_rate) AS avg_activation_rate,
       converted_workspaces / nullif(total_workspaces, 0) AS workspace_conversion_rate,
       converted_workspaces / nullif(pql_workspaces, 0) AS pql_conversion_rate,
       converted_trials / nullif(total_trials, 0) AS trial_conversion_rate
FROM product_activation a
LEFT JOIN pql_signals s ON s.workspace_id = a.workspace_id
LEFT JOIN trial_conversion t ON t.workspace_id = a.workspace_id
GROUP BY 1
