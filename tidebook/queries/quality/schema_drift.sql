-- uses: landed_items
WITH objects AS (
    SELECT connector, resource, run_at, if(connector = 'crm', item -> '$.properties', item) AS fields
    FROM landed_items
    WHERE NOT archived AND connector || '/' || resource
          IN ('crm/companies', 'crm/contacts', 'crm/deals', 'billing/Subscription', 'support/tickets')
), kinds AS (
    SELECT DISTINCT resource, run_at, field_name,
           if(json_type(value) IN ('ARRAY', 'BOOLEAN', 'OBJECT'), lower(json_type(value)),
              if(json_type(value) = 'VARCHAR', 'string', 'number')) AS kind
    FROM (SELECT *, unnest(json_keys(fields)) AS field_name, unnest(fields -> '$.*') AS value FROM objects)
    WHERE json_type(value) <> 'NULL'
), compared AS (
    SELECT connector, resource, run_at, field_name, string_agg(kind, ',' ORDER BY kind) AS new_type,
           lag(new_type) OVER runs AS old_type, row_number() OVER runs AS run_number
    FROM (SELECT DISTINCT connector, resource, run_at FROM objects)
    JOIN (SELECT DISTINCT resource, field_name FROM kinds) USING (resource)
    LEFT JOIN kinds USING (resource, run_at, field_name)
    GROUP BY connector, resource, run_at, field_name
    WINDOW runs AS (PARTITION BY resource, field_name ORDER BY run_at)
)
SELECT * EXCLUDE (run_number), if(old_type IS NULL, 'added', if(new_type IS NULL, 'removed', 'retyped')) AS change_type
FROM compared
WHERE run_number > 1 AND old_type IS DISTINCT FROM new_type
