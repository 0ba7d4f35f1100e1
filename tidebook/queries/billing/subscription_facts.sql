-- uses: billing_summary, seat_utilization, account_spine
SELECT workspace_id, customer_id, account_id, company_name, subscription_status, current_plan AS plan_id,
       active_mrr AS mrr_amount, (12 * active_mrr)::DECIMAL(18, 2) AS arr_amount, seats_purchased, seats_used,
       100 * s.seat_utilization AS seat_utilization_pct, is_ready_for_upsell, is_downsell_risk,
       subscription_status = 'active' AS is_active, subscription_status = 'trialing' AS is_trialing,
       subscription_status = 'past_due' AS is_past_due, subscription_status = 'canceled' AS is_canceled,
       is_churning_soon
FROM billing_summary JOIN seat_utilization s USING (workspace_id) LEFT JOIN account_spine USING (workspace_id)
