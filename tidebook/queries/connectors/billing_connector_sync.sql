-- uses: landed_items, last_good_runs
WITH counted AS (
    SELECT *, resource IN ('Event', 'BalanceTransaction') AS is_appended,
           max(created_at) OVER (PARTITION BY resource ORDER BY run_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM (SELECT *, to_timestamp(try_cast(item ->> '$.created' AS BIGINT)) AS created_at FROM landed_items
          WHERE connector = 'billing' AND id IS NOT NULL)
    WHERE created_at >= '2023-01-01 00:00:00+00' AND created_at < '2025-06-30 07:00:00+00'
)
SELECT DISTINCT ON (resource, id)
       resource, id, created_at, item ->> '$.status' AS status, try_cast(item ->> '$.amount' AS BIGINT) AS amount_cents,
       c.run_at
FROM counted c JOIN last_good_runs newest USING (connector, resource)
WHERE if(is_appended, mark IS NULL OR created_at >= mark, c.run_at = newest.run_at)
ORDER BY if(is_appended, arrival, -arrival)
