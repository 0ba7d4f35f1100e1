-- uses: account_payments
WITH paid AS (
    FROM account_payments WHERE month_date >= '2023-01-01'
), months AS (
    SELECT account_id,
           unnest(generate_series(greatest(min(month_date), DATE '2023-01-01'), DATE '2025-06-01', INTERVAL 1 MONTH))
               ::DATE AS month_date
    FROM account_payments GROUP BY account_id
)
SELECT m.*, ifnull(this.mrr, 0) AS mrr, ifnull(prior.mrr, 0) AS previous_month_mrr
FROM months m
LEFT JOIN paid this ON this.account_id = m.account_id AND this.month_date = m.month_date
LEFT JOIN paid prior ON prior.account_id = m.account_id AND prior.month_date + INTERVAL 1 MONTH = m.month_date
