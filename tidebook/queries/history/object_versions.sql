-- uses: snapshot_states
SELECT resource, id, run_at AS valid_from, lead(run_at) OVER (PARTITION BY resource, id ORDER BY run_at) AS valid_to,
       md5(id || '-' || run_at::TIMESTAMP) AS version_id, tracked
FROM snapshot_states
WHERE tracked IS DISTINCT FROM earlier
QUALIFY tracked IS NOT NULL
