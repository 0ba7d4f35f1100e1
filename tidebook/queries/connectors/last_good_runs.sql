-- uses: page_lists
SELECT connector, resource, max(run_at) AS run_at FROM page_lists WHERE items IS NOT NULL GROUP BY ALL
