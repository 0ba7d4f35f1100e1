SELECT id AS ticket_id, (generate_subscripts(tags, 1) - 1)::INT AS position, unnest(tags) AS value
FROM support_tickets
