-- uses: monthly_movements
SELECT * EXCLUDE (staying_mrr, base), staying_mrr AS starting_mrr,
       (round(10000 * (base - churned_mrr - contraction_mrr) / base) / 100)::DECIMAL(18, 2) AS grr_pct,
       (round(10000 * (base - churned_mrr - contraction_mrr + expansion_mrr) / base) / 100)::DECIMAL(18, 2) AS nrr_pct,
       (round(10000 * churned_mrr / base) / 100)::DECIMAL(18, 2) AS monthly_churn_rate_pct
FROM (SELECT *, if(staying_mrr > 0, staying_mrr, NULL) AS base FROM monthly_movements)
