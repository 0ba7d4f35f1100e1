-- uses: account_dimension
SELECT DISTINCT ON (company_id)
       company_id, workspace_name, domain, mrr, arr, account_segment, health_status, health_reason, subscription_status,
       seats_purchased, seats_used, seat_utilization, is_ready_for_upsell, is_churning_soon,
       TIMESTAMPTZ '2025-06-30 07:00:00+00' AS last_updated_at
FROM account_dimension
WHERE length(company_id) > 8
ORDER BY workspace_id
