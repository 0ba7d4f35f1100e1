SELECT hs_object_id AS deal_id, associated_company_id AS company_id, dealname AS deal_name, pipeline,
       dealstage AS deal_stage, amount, hs_deal_stage_probability AS probability, createdate AS created_at,
       closedate AS closed_at
FROM crm_deals
