-- uses: latest_items
WITH kinds AS (
    SELECT id, unnest(json_keys(item, '$.associations')) AS kind, unnest(item -> '$.associations.*') AS listed
    FROM latest_items WHERE connector = 'crm' AND resource = 'companies'
)
SELECT DISTINCT *
FROM (SELECT id AS company_id, kind, unnest(listed ->> '$.results[*].id') AS associated_id FROM kinds)
WHERE associated_id IS NOT NULL
