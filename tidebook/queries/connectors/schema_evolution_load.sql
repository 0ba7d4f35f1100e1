-- uses: landed_items
WITH live AS (
    SELECT id, run_at, item, arrival = max(arrival) OVER (PARTITION BY id) AS is_latest
    FROM landed_items WHERE connector = 'crm' AND resource = 'companies' AND NOT archived AND id IS NOT NULL
), cells AS (
    SELECT run_at, is_latest, unnest(json_keys(item, '$.properties')) AS column_name,
           unnest(item ->> '$.properties.*') AS text
    FROM live
), last_dropped AS (
    SELECT column_name, list_max(list_filter(runs, lambda run: NOT list_contains(named_in, run))) AS dropped_at,
           list_max(runs) AS last_run
    FROM (SELECT column_name, list(DISTINCT run_at) AS named_in, (SELECT list(DISTINCT run_at) FROM live) AS runs
          FROM cells GROUP BY column_name)
), kept AS (
    SELECT 'add' AS load_mode, column_name, if(is_latest, text, NULL) AS text FROM cells
    UNION ALL
    SELECT 'sync', column_name, if(is_latest AND (dropped_at IS NULL OR run_at > dropped_at), text, NULL)
    FROM cells JOIN last_dropped USING (column_name) WHERE dropped_at IS DISTINCT FROM last_run
)
SELECT load_mode, column_name, (SELECT count(DISTINCT id) FROM live) AS table_rows, count(text) AS filled_rows,
       count(DISTINCT text) AS distinct_values
FROM kept
GROUP BY load_mode, column_name
