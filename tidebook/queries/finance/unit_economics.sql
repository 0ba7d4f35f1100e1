-- uses: icp_score, revenue_retention
WITH recent AS (
    SELECT * FROM revenue_retention WHERE month_date >= '2025-03-01' AND monthly_churn_rate_pct IS NOT NULL
), segments AS (
    SELECT account_segment, count(*) AS n, sum(active_mrr) AS total, (100 * sum(active_mrr))::BIGINT AS cents,
           (SELECT avg((100 * monthly_churn_rate_pct)::BIGINT) FROM recent) AS churn_points
    FROM billing_summary LEFT JOIN icp_score USING (workspace_id)
    WHERE subscription_status = 'active' GROUP BY account_segment
)
SELECT account_segment, n AS active_accounts, total::DECIMAL(18, 2) AS total_segment_mrr,
       (round(cents / n) / 100)::DECIMAL(18, 2) AS avg_mrr_per_account,
       (round(12 * cents / n) / 100)::DECIMAL(18, 2) AS avg_arr_per_account,
       (round(10000 * cents / nullif(sum(cents) OVER (), 0)) / 100)::DECIMAL(18, 2) AS pct_of_total_mrr,
       (round(churn_points) / 100)::DECIMAL(18, 2) AS avg_monthly_churn_rate_pct,
       (SELECT round(avg((100 * nrr_pct)::BIGINT)) / 100 FROM recent)::DECIMAL(18, 2) AS avg_nrr_pct,
       (SELECT round(avg((100 * grr_pct)::BIGINT)) / 100 FROM recent)::DECIMAL(18, 2) AS avg_grr_pct,
       if(churn_points > 0, round(10000 * cents / n / churn_points) / 100, NULL)::DECIMAL(18, 2) AS estimated_ltv,
       if(churn_points > 0 AND cents > 0, round(1000000 / 12 / churn_points) / 100, NULL)::DECIMAL(18, 2)
           AS ltv_arr_ratio
FROM segments
