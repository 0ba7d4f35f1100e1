-- uses: monthly_movements
SELECT * EXCLUDE (staying_mrr, base), staying_mrr + churned_mrr AS starting_mrr,
       (round(10000 * (staying_mrr - contraction_mrr) / base) / 100)::DECIMAL(18, 2) AS grr_pct,
       (round(10000 * (staying_mrr - contraction_mrr + expansion_mrr) / base) / 100)::DECIMAL(18, 2) AS nrr_pct,
       (round(10000 * churned_mrr / base) / 100)::DECIMAL(18, 2) AS monthly_churn_rate_pct
FROM (SELECT *, nullif(greatest(staying_mrr + churned_mrr, 0), 0) AS base FROM monthly_movements)
