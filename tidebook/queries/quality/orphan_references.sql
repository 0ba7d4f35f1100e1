WITH children(child_column, parent, missing_key) AS (
    SELECT 'crm_contacts.associated_company_id', 'company', associated_company_id FROM crm_contacts
    UNION ALL SELECT 'crm_deals.associated_company_id', 'company', associated_company_id FROM crm_deals
    UNION ALL SELECT 'crm_engagements.associated_company_id', 'company', associated_company_id FROM crm_engagements
    UNION ALL SELECT 'app_workspaces.hubspot_company_id', 'company', hubspot_company_id FROM app_workspaces
    UNION ALL SELECT 'app_users.workspace_id', 'workspace', workspace_id FROM app_users
    UNION ALL SELECT 'product_events.workspace_id', 'workspace', workspace_id FROM product_events
    UNION ALL SELECT 'billing_subscriptions.metadata.workspace_id', 'workspace', metadata.workspace_id
              FROM billing_subscriptions
    UNION ALL SELECT 'product_events.user_id', 'user', user_id FROM product_events
    UNION ALL SELECT 'billing_invoices.subscription_id', 'subscription', subscription_id FROM billing_invoices
    UNION ALL SELECT 'billing_payments.invoice_id', 'invoice', invoice_id FROM billing_payments
), parents(parent, missing_key) AS (
    SELECT 'company', hs_object_id FROM crm_companies
    UNION ALL SELECT 'workspace', id FROM app_workspaces
    UNION ALL SELECT 'user', id FROM app_users
    UNION ALL SELECT 'subscription', id FROM billing_subscriptions
    UNION ALL SELECT 'invoice', id FROM billing_invoices
)
SELECT child_column, missing_key, count(*) AS child_rows
FROM children ANTI JOIN parents USING (parent, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
