-- uses: latest_items
WITH RECURSIVE absorbed AS (
    SELECT old_id, min(id) AS absorbed_by
    FROM (SELECT id, unnest(string_split(item ->> '$.properties.hs_merged_object_ids', ';')) AS old_id
          FROM latest_items WHERE connector = 'crm' AND resource = 'companies')
    WHERE old_id NOT IN ('', id)
    GROUP BY old_id
), walk AS (
    SELECT old_id, [old_id, absorbed_by] AS trail FROM absorbed
    UNION ALL
    SELECT w.old_id, list_append(w.trail, a.absorbed_by)
    FROM walk w JOIN absorbed a ON a.old_id = w.trail[-1]
    WHERE NOT list_contains(w.trail, a.absorbed_by)
)
SELECT a.old_id, a.absorbed_by, w.trail[-1] AS surviving_id, (len(w.trail) - 1)::INT AS hops
FROM absorbed a
LEFT JOIN (SELECT * FROM walk WHERE trail[-1] NOT IN (SELECT old_id FROM absorbed)) w USING (old_id)
