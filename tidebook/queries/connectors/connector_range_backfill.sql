-- uses: landed_items
WITH timed AS (
    SELECT connector, resource, run_at, page_id, arrival,
           if(connector = 'telemetry', (item ->> '$[*]')[list_position(value_names, 'uuid')], id) AS item_id,
           CASE WHEN connector = 'billing' THEN to_timestamp(try_cast(item ->> '$.created' AS BIGINT))
                ELSE CASE connector || '.' || resource
                    WHEN 'support.tickets' THEN try_cast(item ->> '$.updated_at' AS TIMESTAMPTZ)
                    WHEN 'support.ticket_events' THEN to_timestamp(try_cast(item ->> '$.timestamp' AS BIGINT))
                    WHEN 'support.chats' THEN coalesce(try_cast(item ->> '$.update_timestamp' AS TIMESTAMPTZ),
                                                       try_cast(item ->> '$.updated_timestamp' AS TIMESTAMPTZ))
                    WHEN 'crm.web_events' THEN try_cast(item ->> '$.occurredAt' AS TIMESTAMPTZ)
                    WHEN 'telemetry.events'
                        THEN try_cast((item ->> '$[*]')[list_position(value_names, 'timestamp')] AS TIMESTAMPTZ)
                END END AS cursor_at
    FROM landed_items
)
SELECT DISTINCT ON (connector, resource, item_id) connector, resource, item_id AS id, cursor_at, run_at, page_id
FROM timed
WHERE item_id IS NOT NULL AND cursor_at >= '2022-10-01 00:00:00+00' AND cursor_at < '2025-06-20 00:00:00+00'
ORDER BY if(resource IN ('Event', 'BalanceTransaction', 'ticket_events', 'web_events', 'events'), arrival, -arrival)
