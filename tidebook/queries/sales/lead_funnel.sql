-- uses: account_spine, product_summary, billing_summary
SELECT s.company_id, s.account_id, lifecyclestage AS lifecycle_stage, hs_lead_status AS lead_status,
       lifecyclestage = 'customer' AS is_customer,
       is_customer OR lifecyclestage IN ('salesqualifiedlead', 'opportunity') AS is_sql_or_beyond,
       is_sql_or_beyond OR lifecyclestage = 'marketingqualifiedlead' AS is_mql_or_beyond,
       p.is_pql IS TRUE AS is_pql, coalesce(p.total_product_events, 0) AS product_events_count,
       coalesce(b.total_mrr, 0) AS current_mrr, b.subscription_status, createdate AS became_lead_at,
       (DATE '2025-06-30' - createdate::DATE)::INT AS lead_age_days
FROM crm_companies c
JOIN account_spine s ON s.company_id = c.hs_object_id AND s.is_primary
LEFT JOIN product_summary p ON p.workspace_id = s.workspace_id
LEFT JOIN billing_summary b ON b.workspace_id = s.workspace_id
