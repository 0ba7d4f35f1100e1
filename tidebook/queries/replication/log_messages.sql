-- uses: landed_items
SELECT DISTINCT ON (lsn) try_cast(item ->> '$.lsn' AS BIGINT) AS lsn, try_cast(item ->> '$.xid' AS BIGINT) AS xid,
       item ->> '$.op' AS op, item ->> '$.relation_id' AS relation_id, item
FROM landed_items
WHERE connector = 'app_db' AND resource = 'changes' AND lsn IS NOT NULL
ORDER BY arrival
