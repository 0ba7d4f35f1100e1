-- uses: landed_items
WITH versions AS (
    SELECT id, arrival, item ->> '$.title' AS title, item -> '$.custom_field_options[*]' AS choices
    FROM landed_items WHERE connector = 'support' AND resource = 'ticket_fields' AND id IS NOT NULL
), first_labels AS (
    SELECT id, choice ->> 'value' AS option_value, first(choice ->> 'name' ORDER BY arrival, place DESC) AS option_label
    FROM (SELECT id, arrival, unnest(choices) AS choice, generate_subscripts(choices, 1) AS place FROM versions)
    WHERE option_value IS NOT NULL GROUP BY ALL
)
SELECT id AS field_id, option_value, title, option_label
FROM (SELECT id, first(title ORDER BY arrival) AS title FROM versions GROUP BY id) LEFT JOIN first_labels USING (id)
