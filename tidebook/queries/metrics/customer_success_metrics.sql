-- uses: account_dimension
SELECT current_plan, subscription_status, count(*) AS subscription_count,
       sum(active_mrr)::DECIMAL(18, 2) AS subscription_mrr, sum(mrr)::DECIMAL(18, 2) AS cs_total_mrr,
       sum(mrr_at_risk)::DECIMAL(18, 2) AS cs_mrr_at_risk, sum(open_tickets)::BIGINT AS sum_open_tickets,
       count(DISTINCT account_id) AS cs_total_accounts,
       count(DISTINCT account_id) FILTER (health_status = 'At Risk') AS cs_at_risk_accounts,
       count(DISTINCT account_id) FILTER (is_churning_soon = 1) AS churning_soon_accounts,
       count(DISTINCT account_id) FILTER (is_low_engagement) AS low_engagement_accounts,
       count(DISTINCT account_id) FILTER (is_ready_for_upsell) AS cs_upsell_ready,
       avg(avg_resolution_hours) AS avg_resolution_hours, cs_at_risk_accounts / cs_total_accounts AS cs_at_risk_rate,
       cs_upsell_ready / cs_total_accounts AS cs_upsell_readiness_rate
FROM account_dimension
WHERE subscription_status IS NOT NULL
GROUP BY current_plan, subscription_status
