-- uses: billing_summary, product_summary, support_summary, crm_summary
WITH signals AS (
    SELECT account_id, workspace_id, subscription_status, coalesce(total_mrr, 0) AS mrr,
           coalesce(open_tickets, 0) AS open_tickets, coalesce(open_deals_count, 0) AS open_deals_count,
           is_low_engagement IS NOT FALSE AS is_low_engagement
    FROM account_spine
    LEFT JOIN billing_summary USING (workspace_id)
    LEFT JOIN product_summary USING (workspace_id)
    LEFT JOIN support_summary USING (account_id)
    LEFT JOIN crm_summary USING (company_id)
), graded AS (
    SELECT *, list_position([workspace_id IS NULL, subscription_status = 'canceled', subscription_status = 'past_due',
                             open_tickets > 5, is_low_engagement, open_deals_count > 0 AND mrr > 0, true], true) AS rule
    FROM signals
)
SELECT * EXCLUDE (rule),
       ['Not a Customer', 'Churned', 'Payment Failing', 'Support Critical', 'Low Engagement', 'Expansion Target',
        'Healthy'][rule] AS health_reason,
       if(rule <= 2, health_reason, if(rule <= 5, 'At Risk', 'Healthy')) AS health_status,
       if(health_status = 'At Risk', mrr, 0) AS mrr_at_risk
FROM graded
