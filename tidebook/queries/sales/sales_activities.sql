SELECT e.hs_engagement_id AS activity_id, e.associated_company_id AS company_id,
       if(c.hs_object_id IS NOT NULL OR company_id IN (SELECT hubspot_company_id FROM app_workspaces),
          md5(company_id), NULL) AS account_id,
       c.name AS company_name, e.owner_id, e.engagement_type AS activity_type, e.created_at AS activity_at,
       e.created_at::DATE AS activity_date
FROM crm_engagements e LEFT JOIN crm_companies c ON c.hs_object_id = e.associated_company_id
WHERE e.associated_company_id IS NOT NULL
