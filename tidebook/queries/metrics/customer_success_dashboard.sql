-- uses: account_health
WITH subscribers AS (SELECT * FROM account_health WHERE subscription_status IS NOT NULL),
cells(chart, label, metrics, amounts) AS (
    SELECT 'mrr_at_risk', 'all', ['mrr_at_risk'], [ifnull(sum(mrr_at_risk), 0)] FROM subscribers
    UNION ALL SELECT 'risk_reasons', health_reason, ['at_risk_accounts'],
                     [count(DISTINCT account_id) FILTER (health_status = 'At Risk')]
              FROM subscribers GROUP BY 2
    UNION ALL SELECT 'at_risk_accounts', account_id || '|' || health_reason, ['mrr_at_risk', 'mrr'],
                     [sum(mrr_at_risk), sum(mrr)]
              FROM subscribers GROUP BY 2
)
SELECT chart, label, unnest(metrics) AS metric, sort_position, unnest(amounts)::DOUBLE AS metric_value
FROM (SELECT *, (row_number() OVER (PARTITION BY chart ORDER BY amounts[1] DESC, label))::INT AS sort_position
FROM cells)
WHERE sort_position <= 500
