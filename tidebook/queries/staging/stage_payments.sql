SELECT id AS payment_id, invoice_id, customer_id, status AS payment_status, failure_code,
       (amount * 0.01)::DECIMAL(18, 2) AS amount, currency, created AS created_at
FROM billing_payments
