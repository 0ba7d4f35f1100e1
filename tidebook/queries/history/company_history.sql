-- uses: object_versions
SELECT id AS company_id, valid_from, valid_to, version_id, tracked[1] AS lifecyclestage, tracked[2] AS hs_lead_status
FROM object_versions
WHERE resource = 'companies'
