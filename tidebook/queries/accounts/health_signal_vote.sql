-- uses: current_subscription
SELECT w.id AS workspace_id, (subscription_status = 'past_due') IS TRUE AS payment_signal,
       is_cancel_at_period_end IS TRUE AS cancel_signal, recent.workspace_id IS NULL AS silence_signal,
       payment_signal::INT + cancel_signal::INT + silence_signal::INT AS signal_count,
       if(subscription_status = 'canceled', 'Churned', if(signal_count >= 2, 'At Risk', 'Healthy')) AS health_status
FROM app_workspaces w
LEFT JOIN current_subscription s ON s.workspace_id = w.id
LEFT JOIN (SELECT DISTINCT workspace_id FROM product_events WHERE DATE '2025-06-30' - occurred_at::DATE <= 30) recent
       ON recent.workspace_id = w.id
