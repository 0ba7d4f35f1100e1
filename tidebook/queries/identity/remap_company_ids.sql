-- uses: merged_company_resolution
SELECT r.*, coalesce(m.surviving_id, r.old_company_id) AS company_id, m.surviving_id IS NOT NULL AS was_remapped
FROM (
    SELECT 'crm_deals' AS table_name, hs_object_id AS record_id, associated_company_id AS old_company_id FROM crm_deals
    UNION ALL SELECT 'crm_engagements', hs_engagement_id, associated_company_id FROM crm_engagements
    UNION ALL SELECT 'app_workspaces', id, hubspot_company_id FROM app_workspaces
) r
LEFT JOIN merged_company_resolution m ON m.old_id = r.old_company_id
