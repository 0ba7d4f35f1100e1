SELECT s.metadata.workspace_id AS workspace_id,
       CASE WHEN bool_or(failure_code IN ('fraudulent', 'issuer_declined', 'stolen_card', 'lost_card'))
           THEN 'fraud_risk'
            WHEN bool_or(failure_code IN ('insufficient_funds', 'balance_insufficient')) THEN 'funds_issue'
            WHEN bool_or(failure_code IN ('card_declined', 'expired_card', 'card_velocity_exceeded')) THEN 'card_issue'
            ELSE 'other' END AS payment_failure_category,
       count(*) AS failed_payments, max(p.created) AS last_failed_at
FROM billing_payments p
JOIN billing_invoices i ON i.id = p.invoice_id
JOIN billing_subscriptions s ON s.id = i.subscription_id
WHERE failure_code IS NOT NULL AND s.metadata.workspace_id IS NOT NULL
GROUP BY 1
