-- uses: page_lists
SELECT connector, resource, run_at, count(*) AS pages, count(*) - count(items) AS bad_pages,
       count(*) FILTER (len(items) = 0) AS empty_pages, ifnull(sum(len(items)), 0)::BIGINT AS item_count,
       max(fetched_at) AS last_fetched_at
FROM page_lists
GROUP BY ALL
