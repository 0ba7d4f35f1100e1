SELECT id AS subscription_id, customer_id, metadata.workspace_id AS workspace_id,
       metadata.hubspot_company_id AS company_id, status AS subscription_status, plan_id,
       (unit_amount * 0.01)::DECIMAL(18, 2) AS unit_amount, quantity AS seats_purchased,
       (lower(cancel_at_period_end) IN ('true', '1', 'yes')) IS TRUE AS is_cancel_at_period_end,
       created AS created_at, current_period_start AS current_period_start_at,
       current_period_end AS current_period_end_at, trial_end AS trial_end_at
FROM billing_subscriptions
