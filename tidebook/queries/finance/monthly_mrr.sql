SELECT s.metadata.workspace_id AS workspace_id, date_trunc('month', i.created)::DATE AS month_date,
       (sum(amount_paid) * 0.01)::DECIMAL(18, 2) AS mrr, count(*) AS paid_invoices
FROM billing_invoices i JOIN billing_subscriptions s ON s.id = i.subscription_id
WHERE i.status = 'paid' AND s.metadata.workspace_id IS NOT NULL
GROUP BY ALL
