-- uses: revenue_retention
SELECT if(metric LIKE '%pct', 'retention_trend', 'mrr_movements') AS chart, month_date::VARCHAR AS label, metric,
       (dense_rank() OVER (ORDER BY month_date))::INT AS sort_position, amount::DOUBLE AS metric_value
FROM revenue_retention
UNPIVOT INCLUDE NULLS (amount FOR metric IN (new_mrr, expansion_mrr, contraction_mrr, churned_mrr, nrr_pct, grr_pct))
