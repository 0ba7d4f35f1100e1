-- uses: monthly_mrr
SELECT md5(coalesce(w.hubspot_company_id, w.id)) AS account_id, month_date, sum(mrr)::DECIMAL(18, 2) AS mrr
FROM monthly_mrr JOIN app_workspaces w ON w.id = workspace_id
WHERE month_date <= '2025-06-01'
GROUP BY ALL
