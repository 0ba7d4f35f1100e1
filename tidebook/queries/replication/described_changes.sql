-- uses: log_messages
WITH described AS (
    SELECT m.lsn, m.xid, m.op, r.item ->> '$.relation_name' AS relation_name, c.lsn AS commit_lsn,
           try_cast(c.item ->> '$.commit_ts' AS TIMESTAMPTZ) AS commit_ts, m.item -> '$.tuple[*]' AS cells,
           r.item ->> '$.columns[*].name' AS names
    FROM log_messages m
    ASOF JOIN (SELECT * FROM log_messages WHERE op = 'R') r ON r.relation_id = m.relation_id AND m.lsn > r.lsn
    JOIN (SELECT DISTINCT ON (xid) * FROM log_messages WHERE op = 'C' ORDER BY lsn) c ON c.xid = m.xid
    WHERE m.op IN ('I', 'U', 'D')
)
SELECT * EXCLUDE (cells, names),
       map(names, list_transform(names, lambda name, i:
           if((cells[i] ->> 'col_data_category') = 't', cells[i] ->> 'col_data', NULL))) AS texts,
       len(list_filter(cells, lambda cell: ifnull(cell ->> 'col_data_category', '') NOT IN ('t', 'n'))) = 0 AS is_whole
FROM described
WHERE starts_with(relation_name, '_') IS NOT TRUE
