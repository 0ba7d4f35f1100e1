-- uses: subscription_history
SELECT i.id AS invoice_id, i.subscription_id, i.created AS created_at, h.valid_from, h.status AS subscription_status,
       h.plan_id, h.quantity, if(h.version_id IS NOT NULL, h.valid_to IS NULL, NULL) AS is_current_version
FROM billing_invoices i
LEFT JOIN subscription_history h
       ON h.subscription_id = i.subscription_id AND i.created >= h.valid_from
           AND i.created < ifnull(h.valid_to, 'infinity')
