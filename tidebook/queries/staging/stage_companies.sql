SELECT hs_object_id AS company_id, name AS company_name, domain, industry, employee_count,
       lifecyclestage AS lifecycle_stage, hs_lead_status AS lead_status, hubspot_owner_id AS owner_id,
       utm_source, utm_campaign, createdate AS created_at, hs_lastmodifieddate AS updated_at
FROM crm_companies
