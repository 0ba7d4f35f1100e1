-- uses: billing_summary, account_spine
SELECT workspace_id, account_id, company_name, current_plan AS plan_id, subscription_status,
       s.current_period_start AS trial_started_at, trial_end_at, first_payment_at AS converted_at, successful_payments,
       converted_at IS NOT NULL AS is_converted,
       (converted_at::DATE - trial_started_at::DATE)::INT AS time_to_convert_days,
       (trial_end_at::DATE - DATE '2025-06-30')::INT AS trial_days_remaining, is_trial_at_risk,
       if(is_converted, false, trial_end_at < '2025-06-30 07:00:00+00') AS is_expired_unconverted
FROM billing_summary
LEFT JOIN account_spine USING (workspace_id)
JOIN billing_subscriptions s ON s.id = subscription_id
WHERE subscription_status = 'trialing' OR trial_end_at IS NOT NULL
