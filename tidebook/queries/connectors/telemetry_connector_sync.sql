-- uses: landed_items
WITH named AS (
    SELECT arrival, run_at, cells[list_position(value_names, 'uuid')] AS uuid,
           cells[list_position(value_names, 'event')] AS event_name,
           cells[list_position(value_names, 'distinct_id')] AS distinct_id,
           cells[list_position(value_names, 'person_id')] AS person_id,
           cells[list_position(value_names, 'properties')] AS properties,
           try_cast(cells[list_position(value_names, 'timestamp')] AS TIMESTAMPTZ) AS occurred_at,
           try_cast(cells[list_position(value_names, 'created_at')] AS TIMESTAMPTZ) AS created_at,
           cells[list_position(value_names, 'elements_chain')] AS elements_chain,
           cells[list_position(value_names, 'session_id')] AS session_id
    FROM (SELECT *, item ->> '$[*]' AS cells FROM landed_items WHERE connector = 'telemetry' AND resource = 'events')
), marked AS (
    SELECT *, max(occurred_at) OVER (ORDER BY run_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM named WHERE uuid IS NOT NULL
)
SELECT DISTINCT ON (uuid) * EXCLUDE (arrival, mark)
FROM marked
WHERE occurred_at > greatest(mark, TIMESTAMPTZ '2024-01-01 00:00:00+00')
ORDER BY arrival
