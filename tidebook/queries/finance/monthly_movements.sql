-- uses: mrr_waterfall
WITH moves AS (SELECT *, mrr_movement_type AS kind, abs(mrr_change_amount) AS size FROM mrr_waterfall)
SELECT month_date,
       sum(if(kind IN ('retained', 'expansion', 'contraction'), previous_month_mrr, 0))::DECIMAL(18, 2) AS staying_mrr,
       sum(if(kind = 'new', size, 0))::DECIMAL(18, 2) AS new_mrr,
       sum(if(kind = 'expansion', size, 0))::DECIMAL(18, 2) AS expansion_mrr,
       sum(if(kind = 'contraction', size, 0))::DECIMAL(18, 2) AS contraction_mrr,
       sum(if(kind = 'churn', size, 0))::DECIMAL(18, 2) AS churned_mrr,
       sum(if(kind = 'resurrection', size, 0))::DECIMAL(18, 2) AS resurrection_mrr,
       sum(mrr)::DECIMAL(18, 2) AS ending_mrr,
       (new_mrr + resurrection_mrr + expansion_mrr - contraction_mrr - churned_mrr)::DECIMAL(18, 2) AS net_mrr_change,
       count(*) FILTER (previous_month_mrr > 0) AS starting_accounts, count(*) FILTER (mrr > 0) AS ending_accounts,
       count(*) FILTER (kind = 'churn') AS churned_accounts,
       (round(10000 * churned_accounts / nullif(starting_accounts, 0)) / 100)::DECIMAL(18, 2) AS logo_churn_rate_pct
FROM moves
GROUP BY month_date
