WITH paired AS (
    SELECT w.id AS workspace_id, coalesce(w.hubspot_company_id, c.hs_object_id) AS company_id,
           coalesce(c.name, w.name) AS workspace_name, c.name AS company_name, c.domain,
           lower(c.domain) AS account_domain, c.industry
    FROM app_workspaces w FULL JOIN crm_companies c ON c.hs_object_id = w.hubspot_company_id
)
SELECT md5(coalesce(company_id, workspace_id)) AS account_id, *,
       row_number() OVER (PARTITION BY account_id ORDER BY workspace_id) = 1 AS is_primary
FROM paired
