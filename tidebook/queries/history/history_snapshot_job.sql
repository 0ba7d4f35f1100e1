-- uses: snapshot_states
SELECT MAP {'Subscription': 'subscription', 'deals': 'deal', 'companies': 'company'}[resource] AS entity,
       * EXCLUDE (resource),
       (sum(new_ids + changed_ids) OVER (PARTITION BY resource ORDER BY run_at))::BIGINT AS total_versions
FROM (
    SELECT resource, run_at, count(tracked) FILTER (earlier IS NULL) AS new_ids,
           count(tracked) FILTER (earlier IS NOT NULL AND tracked IS DISTINCT FROM earlier) AS changed_ids,
           count(earlier) FILTER (tracked IS NULL) AS removed_ids, count(tracked) AS open_versions
    FROM snapshot_states GROUP BY ALL
)
