-- uses: mrr_waterfall
WITH members AS (
    SELECT account_id, month_date AS cohort_month, mrr AS first_mrr,
           unnest(generate_series(0, date_diff('month', month_date, DATE '2025-06-01')))::INT AS months_since
    FROM mrr_waterfall WHERE mrr_movement_type = 'new'
)
SELECT cohort_month, months_since, count(*) AS cohort_accounts, sum(first_mrr)::DECIMAL(18, 2) AS cohort_mrr,
       count(*) FILTER (w.mrr > 0) AS paying_accounts, sum(ifnull(w.mrr, 0))::DECIMAL(18, 2) AS mrr,
       paying_accounts / cohort_accounts AS logo_retention, sum(ifnull(w.mrr, 0)) / cohort_mrr AS net_retention
FROM members m
LEFT JOIN mrr_waterfall w ON w.account_id = m.account_id AND w.month_date = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
