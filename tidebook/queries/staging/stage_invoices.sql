SELECT id AS invoice_id, subscription_id, customer_id, status AS invoice_status, billing_reason,
       (COLUMNS('^amount_') * 0.01)::DECIMAL(18, 2), created AS created_at, due_date, paid_at, period_start, period_end
FROM billing_invoices
