-- uses: transform_job, quality_report_job, sync_requests, source_freshness
WITH loaded(output_name, row_count) AS (
    SELECT 'crm_companies', count(*) FROM crm_companies
    UNION ALL SELECT 'crm_contacts', count(*) FROM crm_contacts
    UNION ALL SELECT 'crm_deals', count(*) FROM crm_deals
    UNION ALL SELECT 'crm_engagements', count(*) FROM crm_engagements
    UNION ALL SELECT 'app_workspaces', count(*) FROM app_workspaces
    UNION ALL SELECT 'app_users', count(*) FROM app_users
    UNION ALL SELECT 'product_events', count(*) FROM product_events
    UNION ALL SELECT 'billing_subscriptions', count(*) FROM billing_subscriptions
    UNION ALL SELECT 'billing_invoices', count(*) FROM billing_invoices
    UNION ALL SELECT 'billing_payments', count(*) FROM billing_payments
    UNION ALL SELECT 'support_tickets', count(*) FROM support_tickets
)
SELECT *
FROM (
    SELECT 'load' AS stage, * FROM loaded
    UNION ALL SELECT 'history', * FROM loaded WHERE output_name IN ('billing_subscriptions', 'crm_deals',
                     'crm_companies')
    UNION ALL SELECT 'mart', table_name, row_count FROM transform_job
    UNION ALL SELECT 'quality', check_name, failures FROM quality_report_job
    UNION ALL SELECT 'sync', kind, count(object_id)
              FROM (VALUES ('company'), ('contact'), ('link')) feeds(kind) LEFT JOIN sync_requests USING (kind)
              GROUP BY kind
)
WHERE stage = 'load'
   OR NOT EXISTS (FROM source_freshness WHERE status = 'error' AND checked_at = '2025-06-30 07:00:00+00')
