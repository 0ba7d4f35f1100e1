-- uses: landed_items
-- Every id of an entity in every one of its snapshots, with its tracked values, which are null while it is absent.
WITH runs AS (
    SELECT DISTINCT connector, resource, run_at FROM page_lists
    WHERE items IS NOT NULL AND (connector = 'billing' AND resource = 'Subscription'
                                 OR connector = 'crm' AND resource IN ('deals', 'companies') AND NOT archived)
), seen AS (
    SELECT DISTINCT ON (resource, id, run_at) resource, id, run_at,
           CASE resource
               WHEN 'Subscription' THEN [item ->> '$.status', item ->> '$.plan_id',
                                         try_cast(item ->> '$.unit_amount' AS BIGINT)::VARCHAR,
                                         try_cast(item ->> '$.quantity' AS INT)::VARCHAR,
                                         try_cast(item ->> '$.cancel_at_period_end' AS BOOLEAN)::VARCHAR]
               WHEN 'deals' THEN [item ->> '$.properties.dealstage',
                                  try_cast(item ->> '$.properties.amount' AS DECIMAL(18, 2))::VARCHAR,
                                  try_cast(item ->> '$.properties.closedate' AS TIMESTAMPTZ)::VARCHAR,
                                  try_cast(item ->> '$.properties.hs_deal_stage_probability' AS DECIMAL(5, 2))::VARCHAR]
               ELSE [item ->> '$.properties.lifecyclestage', item ->> '$.properties.hs_lead_status'] END AS tracked
    FROM landed_items JOIN runs USING (connector, resource, run_at)
    WHERE id IS NOT NULL AND (connector = 'billing' OR NOT archived)
    ORDER BY arrival DESC
)
SELECT resource, id, run_at, tracked, lag(tracked) OVER (PARTITION BY resource, id ORDER BY run_at) AS earlier
FROM runs LEFT JOIN (SELECT DISTINCT resource, id FROM seen) USING (resource) LEFT JOIN seen
    USING (resource, id, run_at)
