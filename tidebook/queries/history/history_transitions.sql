-- uses: object_versions
WITH moves AS (
    SELECT field_name, id AS object_id, valid_from AS changed_at, lag(tracked[slot]) OVER versions AS from_value,
           tracked[slot] AS to_value,
           ['appointmentscheduled', 'qualifiedtobuy', 'presentationscheduled', 'decisionmakerboughtin',
            'contractsent', 'closedwon', 'closedlost'] AS stages
    FROM object_versions
    JOIN (VALUES ('Subscription', 'status', 1), ('Subscription', 'plan_id', 2), ('deals', 'dealstage', 1),
                 ('companies', 'lifecyclestage', 1)) watched(resource, field_name, slot) USING (resource)
    WINDOW versions AS (PARTITION BY field_name, id ORDER BY valid_from)
    QUALIFY row_number() OVER versions > 1
)
SELECT * EXCLUDE (stages),
       (field_name = 'dealstage' AND (list_position(stages, to_value) < list_position(stages, from_value)
                                      OR from_value = 'closedwon' AND to_value = 'closedlost')) IS TRUE AS is_regression
FROM moves
WHERE from_value IS DISTINCT FROM to_value
