-- uses: described_changes
SELECT lsn, try_cast(texts['id'] AS BIGINT) AS id, texts['workspace_id'] AS workspace_id, texts['verb'] AS verb,
       try_cast(texts['severity'] AS SMALLINT) AS severity, try_cast(texts['logged_at'] AS TIMESTAMP) AS logged_at,
       texts['local_time'] AS local_time
FROM described_changes
WHERE relation_name = 'audit_log' AND op = 'I' AND is_whole
