-- uses: landed_items
WITH timed AS (
    SELECT *, try_cast(item ->> '$.occurredAt' AS TIMESTAMPTZ) AS occurred_at,
           max(occurred_at) OVER (ORDER BY run_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM landed_items WHERE connector = 'crm' AND resource = 'web_events' AND id IS NOT NULL
)
SELECT DISTINCT ON (id) id, 'contact_events_' || ifnull(item ->> '$.eventType', 'None') AS route,
       item ->> '$.eventType' AS event_type, item ->> '$.objectId' AS contact_id, occurred_at
FROM timed
WHERE occurred_at >= greatest(mark, TIMESTAMPTZ '2024-02-10 00:00:00+00')
ORDER BY arrival
