-- uses: landed_items
SELECT DISTINCT ON (id, name) id AS deal_id, name[len('hs_v2_date_entered_') + 1:] AS stage,
       try_cast(text AS TIMESTAMPTZ) AS entered_at
FROM (SELECT id, arrival, unnest(json_keys(item, '$.properties')) AS name, unnest(item ->> '$.properties.*') AS text
      FROM landed_items WHERE connector = 'crm' AND resource = 'deals' AND id IS NOT NULL)
WHERE starts_with(name, 'hs_v2_date_entered_') AND text IS NOT NULL
ORDER BY arrival DESC
