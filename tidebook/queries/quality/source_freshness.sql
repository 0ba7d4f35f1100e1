WITH sources(table_name, newest_at, limits) AS (
    SELECT 'crm_companies', max(loaded_at), [25, 49] FROM crm_companies
    UNION ALL SELECT 'crm_contacts', max(loaded_at), [25, 49] FROM crm_contacts
    UNION ALL SELECT 'crm_deals', max(loaded_at), [25, 49] FROM crm_deals
    UNION ALL SELECT 'billing_subscriptions', max(loaded_at), [25, 49] FROM billing_subscriptions
    UNION ALL SELECT 'app_workspaces', max(loaded_at), [7, 13] FROM app_workspaces
    UNION ALL SELECT 'app_users', max(loaded_at), [7, 13] FROM app_users
    UNION ALL SELECT 'product_events', max(loaded_at), [2, 6] FROM product_events
    UNION ALL SELECT 'support_tickets', max(updated_at), [12, 24] FROM support_tickets
)
SELECT table_name, checked_at, newest_at, (epoch_us(checked_at) - epoch_us(newest_at)) / 3600000000 AS age_hours,
       if(newest_at IS NULL OR age_hours > limits[2], 'error', if(age_hours > limits[1], 'warn', 'pass')) AS status
FROM (SELECT *, TIMESTAMPTZ '2025-06-30 07:00:00+00' + to_hours(unnest([0, 6, 24, 48])) AS checked_at FROM sources)
