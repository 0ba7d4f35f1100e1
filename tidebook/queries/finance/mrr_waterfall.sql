-- uses: account_month_grid
SELECT account_id, month_date, md5(account_id || '-' || month_date) AS waterfall_id, mrr, previous_month_mrr,
       (mrr - previous_month_mrr)::DECIMAL(18, 2) AS mrr_change_amount,
       CASE WHEN previous_month_mrr = 0
                THEN if(month_date > min(month_date) OVER (PARTITION BY account_id), 'resurrection', 'new')
            WHEN mrr > previous_month_mrr AND previous_month_mrr > 0 THEN 'expansion'
            WHEN previous_month_mrr > mrr AND mrr > 0 THEN 'contraction'
            WHEN mrr = 0 THEN 'churn' ELSE 'retained' END AS mrr_movement_type
FROM account_month_grid
WHERE mrr > 0 OR previous_month_mrr > 0
