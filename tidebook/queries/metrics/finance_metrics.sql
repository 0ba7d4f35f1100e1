-- uses: revenue_retention
WITH movements AS (
    SELECT date_trunc('quarter', month_date)::DATE AS quarter_start, sum(mrr)::DECIMAL(18, 2) AS total_mrr,
           sum(change)::DECIMAL(18, 2) AS net_mrr_change, sum(12 * change)::DECIMAL(18, 2) AS net_arr_change,
           sum(if(kind = 'new', change, 0))::DECIMAL(18, 2) AS new_mrr,
           sum(if(kind = 'expansion', change, 0))::DECIMAL(18, 2) AS expansion_mrr,
           sum(if(kind = 'contraction', change, 0))::DECIMAL(18, 2) AS contraction_mrr,
           sum(if(kind = 'resurrection', change, 0))::DECIMAL(18, 2) AS resurrection_mrr,
           sum(if(kind = 'churn', abs(change), 0))::DECIMAL(18, 2) AS churned_mrr
    FROM (SELECT *, mrr_movement_type AS kind, mrr_change_amount AS change FROM mrr_waterfall) GROUP BY 1
), rates AS (
    SELECT date_trunc('quarter', month_date)::DATE AS quarter_start, avg(nrr_pct) AS avg_nrr, avg(grr_pct) AS avg_grr,
           avg(monthly_churn_rate_pct) AS avg_churn_rate, avg(logo_churn_rate_pct) AS avg_logo_churn
    FROM revenue_retention GROUP BY 1
)
SELECT * FROM movements JOIN rates USING (quarter_start)
