-- uses: company_sync_feed, contact_sync_feed, association_sync_feed
SELECT 'company' AS kind, company_id AS object_id, 'PATCH' AS method, '/companies/' || company_id AS path,
       to_json({'properties': {
           'name': workspace_name, 'domain': domain, 'mrr': mrr::DOUBLE::VARCHAR, 'arr': arr::DOUBLE::VARCHAR,
           'account_segment': account_segment, 'health_status': health_status, 'health_reason': health_reason,
           'subscription_status': ifnull(subscription_status, ''), 'is_ready_for_upsell': is_ready_for_upsell::VARCHAR,
           'is_churning_soon': is_churning_soon::VARCHAR}})::VARCHAR AS body
FROM company_sync_feed
UNION ALL
SELECT 'contact', contact_id, 'PATCH', '/contacts/' || contact_id,
       to_json({'properties': struct_pack(intent_tier, recommended_action, gtm_priority, icp_tier,
                                          gtm_priority_rank := gtm_priority_rank::VARCHAR)})::VARCHAR
FROM contact_sync_feed
UNION ALL
SELECT 'link', contact_id, 'PUT', format('/contacts/{}/associations/companies/{}/0-1', contact_id, company_id), NULL
FROM association_sync_feed
