-- uses: described_changes
-- Every typed image of a seat: snapshot rows, with op 'S', and accepted changes.
SELECT try_cast(texts['id'] AS BIGINT) AS id, texts['workspace_id'] AS workspace_id, texts['seat_role'] AS seat_role,
       MAP {'t': true, 'f': false}[texts['is_active']] AS is_active,
       try_cast(texts['login_count'] AS INT) AS login_count,
       try_cast(texts['price'] AS DECIMAL(10, 2)) AS price, try_cast(texts['renews_on'] AS DATE) AS renews_on,
       try_cast(texts['last_seen_at'] AS TIMESTAMPTZ) AS last_seen_at,
       if(length(texts['badge']) % 2 = 0, try(unhex(texts['badge'][3:])), NULL) AS badge,
       texts['prefs'] AS prefs, if(op = 'S', NULL, try_cast(texts['score'] AS DOUBLE)) AS score, lsn, op,
       if(op = 'D', commit_ts, NULL) AS deleted_ts, arrival
FROM (
    SELECT lsn, op, commit_ts, texts FROM described_changes WHERE relation_name = 'seats' AND is_whole
    UNION ALL BY NAME
    SELECT 0 AS lsn, 'S' AS op, map(json_keys(item), item ->> '$.*') AS texts, arrival
    FROM landed_items WHERE connector = 'app_db' AND resource = 'seats_snapshot'
)
WHERE id IS NOT NULL
