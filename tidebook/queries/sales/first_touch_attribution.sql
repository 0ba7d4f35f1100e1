-- uses: account_spine, billing_summary, crm_summary
SELECT account_id, workspace_id, company_id, utm_source AS acquisition_channel, utm_campaign AS first_touch_campaign,
       coalesce(total_mrr, 0) AS mrr, coalesce(lifetime_revenue, 0) AS lifetime_revenue,
       coalesce(won_deals_count, 0) AS won_deals_count, w.created_at::DATE AS account_created_at
FROM account_spine
LEFT JOIN billing_summary USING (workspace_id)
LEFT JOIN crm_summary USING (company_id)
LEFT JOIN crm_companies c ON c.hs_object_id = company_id
LEFT JOIN app_workspaces w ON w.id = workspace_id
WHERE company_id IS NOT NULL
