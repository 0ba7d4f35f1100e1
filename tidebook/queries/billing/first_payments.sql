SELECT customer_id, min(created) AS first_payment_at, count(*) AS successful_payments
FROM billing_payments
WHERE status = 'succeeded' AND customer_id IS NOT NULL
GROUP BY customer_id
