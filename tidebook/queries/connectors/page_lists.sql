-- Each landed page with its list of items, which is null if the page is bad.
WITH keyed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document,
           '/' || CASE connector WHEN 'crm' THEN 'results' WHEN 'telemetry' THEN 'results' WHEN 'billing' THEN 'data'
                                 WHEN 'support' THEN resource
                                 WHEN 'app_db' THEN if(resource = 'changes', 'messages', 'rows') END AS pointer
    FROM landed_pages
)
SELECT page_id, connector, resource, archived, run_at, fetched_at, document ->> '$.columns[*]' AS value_names,
       if(json_type(document, pointer) = 'ARRAY', json_extract(json_extract(document, pointer), '$[*]'), NULL) AS items
FROM keyed
