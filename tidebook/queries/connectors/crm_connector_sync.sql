-- uses: latest_items
SELECT resource, id,
       json_extract_string(fields, if(resource = 'companies', 'name', if(resource = 'deals', 'dealname', 'email')))
           AS label,
       json_extract_string(fields, MAP {'companies': 'lifecyclestage', 'deals': 'dealstage'}[resource]) AS stage,
       list_count(fields ->> '$.*')::INT AS field_count, archived AS is_deleted, run_at AS last_run_at
FROM (SELECT *, if(json_type(item, '$.properties') = 'OBJECT', item -> '$.properties', item) AS fields
FROM latest_items)
WHERE connector = 'crm' AND resource IN ('companies', 'contacts', 'deals', 'owners')
