-- uses: landed_items
SELECT resource, id, last(item ->> '$.name' ORDER BY arrival) AS name, min(run_at) AS first_run_at,
       max(run_at) AS last_run_at
FROM landed_items
WHERE connector = 'telemetry' AND resource <> 'events' AND id IS NOT NULL
GROUP BY ALL
