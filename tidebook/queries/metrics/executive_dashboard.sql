-- uses: account_dimension
WITH subscribers AS (SELECT * FROM account_dimension WHERE subscription_status IS NOT NULL),
cells(chart, label, metrics, amounts, weight) AS (
    SELECT 'total_mrr', 'all', ['mrr'], [ifnull(sum(mrr), 0)], 0 FROM account_dimension
    UNION ALL SELECT 'mrr_at_risk', 'all', ['mrr_at_risk'], [ifnull(sum(mrr_at_risk), 0)], 0 FROM subscribers
    UNION ALL SELECT 'mrr_by_segment', account_segment, ['mrr'], [sum(mrr)], sum(mrr) FROM account_dimension GROUP BY 2
    UNION ALL SELECT 'health_distribution', health_status, ['accounts', 'at_risk_accounts'],
                     [count(DISTINCT account_id), count(DISTINCT account_id) FILTER (health_status = 'At Risk')], 0
              FROM subscribers GROUP BY 2
)
SELECT chart, label, unnest(metrics) AS metric, sort_position, unnest(amounts)::DOUBLE AS metric_value
FROM (SELECT *, (row_number() OVER (PARTITION BY chart ORDER BY weight DESC, label))::INT AS sort_position FROM cells)
