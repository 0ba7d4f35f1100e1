-- uses: account_dimension
SELECT account_segment, industry, count(DISTINCT account_id) AS total_accounts,
       count(DISTINCT account_id) FILTER (health_status = 'At Risk') AS at_risk_accounts,
       count(DISTINCT account_id) FILTER (health_status = 'Churned') AS churned_accounts,
       count(DISTINCT account_id) FILTER (is_pql) AS total_pqls,
       count(DISTINCT account_id) FILTER (is_ready_for_upsell) AS upsell_ready_accounts,
       sum(mrr)::DECIMAL(18, 2) AS total_mrr, sum(arr)::DECIMAL(18, 2) AS total_arr,
       sum(active_mrr)::DECIMAL(18, 2) AS total_active_mrr, sum(mrr_at_risk)::DECIMAL(18, 2) AS total_mrr_at_risk,
       sum(total_product_events)::BIGINT AS total_product_events, avg(seat_utilization) AS avg_seat_utilization,
       at_risk_accounts / total_accounts AS at_risk_rate, churned_accounts / total_accounts AS churn_rate_accounts,
       total_pqls / total_accounts AS pql_rate, upsell_ready_accounts / total_accounts AS upsell_readiness_rate
FROM account_dimension
GROUP BY account_segment, industry
