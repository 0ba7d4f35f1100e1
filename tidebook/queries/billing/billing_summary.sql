-- uses: current_subscription, first_payments
SELECT workspace_id, subscription_id, customer_id, subscription_status, plan_id AS current_plan, trial_end_at,
       if(subscription_status = 'active', amount, 0) AS active_mrr,
       if(subscription_status = 'canceled', 0, amount) AS total_mrr,
       (subscription_status = 'past_due')::INT AS is_payment_failing, is_cancel_at_period_end::INT AS is_churning_soon,
       first_payment_at, coalesce(successful_payments, 0) AS successful_payments,
       (subscription_status = 'trialing' AND first_payment_at IS NULL
        AND trial_end_at::DATE BETWEEN '2025-06-30' AND '2025-07-03') IS TRUE AS is_trial_at_risk
FROM current_subscription LEFT JOIN first_payments USING (customer_id)
