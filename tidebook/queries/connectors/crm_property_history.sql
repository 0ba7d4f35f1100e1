-- uses: landed_items
WITH lists AS (
    SELECT id, unnest(json_keys(item, '$.propertiesWithHistory')) AS property_name,
           unnest(item -> '$.propertiesWithHistory.*') AS entries
    FROM landed_items WHERE connector = 'crm' AND resource = 'deal_changes' AND id IS NOT NULL
)
SELECT id AS deal_id, property_name, try_cast(entry ->> 'timestamp' AS TIMESTAMPTZ) AS changed_at,
       entry ->> 'value' AS new_value, entry ->> 'sourceType' AS source_type, count(*) AS times_fetched
FROM (SELECT id, property_name, unnest(entries -> '$[*]') AS entry FROM lists)
GROUP BY ALL
