WITH counted(table_name, step, bucket_start, size) AS (
    SELECT 'crm_companies', to_hours(24), date_trunc('day', createdate), count(*) FROM crm_companies GROUP BY 3
    UNION ALL SELECT 'billing_subscriptions', to_hours(24), date_trunc('day', created), count(*)
              FROM billing_subscriptions GROUP BY 3
    UNION ALL SELECT 'app_workspaces', to_hours(24), date_trunc('day', created_at), count(*)
              FROM app_workspaces GROUP BY 3
    UNION ALL SELECT 'product_events', to_hours(1), date_trunc('hour', occurred_at), count(*)
              FROM product_events GROUP BY 3
), buckets AS (
    SELECT table_name, unnest(generate_series(min(bucket_start), max(bucket_start), step)) AS bucket_start
    FROM counted GROUP BY table_name, step
), judged AS (
    SELECT table_name, bucket_start, ifnull(size, 0) AS row_count,
           list(ifnull(size, 0)) OVER (PARTITION BY table_name ORDER BY bucket_start
                                       ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline
    FROM buckets LEFT JOIN counted USING (table_name, bucket_start)
)
SELECT table_name, bucket_start, row_count, list_avg(baseline) AS baseline_mean,
       list_stddev_samp(baseline) AS baseline_stddev, if(row_count > baseline_mean, 'high', 'low') AS direction
FROM judged
WHERE len(baseline) = 14 AND abs(row_count - baseline_mean) > 3 * baseline_stddev + 1e-9
