SELECT i.id AS invoice_id, i.status AS invoice_status, (i.amount_paid * 0.01)::DECIMAL(18, 2) AS amount_paid,
       (sum(if(p.status = 'succeeded', p.amount, 0)) * 0.01)::DECIMAL(18, 2) AS amount_collected,
       (amount_collected - i.amount_paid * 0.01)::DECIMAL(18, 2) AS difference,
       count(p.failure_code) AS failed_attempts,
       (max(p.created) FILTER (p.status = 'succeeded') > min(p.created) FILTER (p.failure_code IS NOT NULL)) IS TRUE
           AS was_recovered,
       CASE WHEN difference = 0 THEN 'matched' WHEN count(*) FILTER (p.status = 'succeeded') = 0 THEN 'no_payment'
            WHEN difference < 0 THEN 'short' ELSE 'over' END AS finding
FROM billing_invoices i LEFT JOIN billing_payments p ON p.invoice_id = i.id
GROUP BY i.id, i.status, i.amount_paid
