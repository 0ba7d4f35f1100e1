-- uses: page_lists
SELECT *, item ->> '$.id' AS id, row_number() OVER (ORDER BY run_at, page_id, place) AS arrival
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM page_lists)
