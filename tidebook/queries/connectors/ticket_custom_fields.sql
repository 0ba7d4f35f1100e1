-- uses: ticket_field_labels, latest_items
WITH entries AS (
    SELECT id, unnest(item -> '$.custom_fields[*]') AS entry,
           generate_subscripts(item -> '$.custom_fields[*]', 1) AS place
    FROM latest_items WHERE connector = 'support' AND resource = 'tickets'
), known AS (
    SELECT field_id, title, list(option_value ORDER BY option_value) FILTER (option_value IS NOT NULL) AS codes,
           list(option_label ORDER BY option_value) AS names
    FROM ticket_field_labels GROUP BY ALL
)
SELECT id AS ticket_id, (place - 1)::INT AS entry_position, entry ->> 'id' AS field_id, title AS column_name,
       CASE WHEN json_type(entry, '$.value') = 'ARRAY'
                THEN ifnull(list_aggregate(list_transform(entry ->> '$.value[*]', lambda code:
                     if(list_contains(codes, code), names[list_position(codes, code)], code)), 'string_agg', '|'), '')
            WHEN codes IS NULL OR (entry -> '$.value')::VARCHAR IN ('null', 'false', '0', '""', '{}')
                THEN entry ->> 'value'
            ELSE names[list_position(codes, entry ->> 'value')] END AS field_value
FROM entries LEFT JOIN known ON known.field_id = (entry ->> 'id')
