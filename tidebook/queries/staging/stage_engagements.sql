SELECT hs_engagement_id AS engagement_id, associated_company_id AS company_id, owner_id, engagement_type, created_at
FROM crm_engagements
