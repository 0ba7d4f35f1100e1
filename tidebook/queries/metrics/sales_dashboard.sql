-- uses: deal_facts
WITH cells(chart, label, metrics, amounts) AS (
    SELECT 'by_stage', ifnull(deal_stage, '(none)'), ['weighted_amount'], [sum(weighted_amount)::DOUBLE]
    FROM deal_facts GROUP BY 2
    UNION ALL SELECT 'by_segment', ifnull(account_segment, '(none)'), ['deal_amount', 'weighted_amount', 'win_rate'],
                     [sum(deal_amount), sum(weighted_amount), count(*) FILTER (is_won) / count(*)]
              FROM deal_facts GROUP BY 2
    UNION ALL SELECT 'stale_deals', deal_id, ['stale_deals'], [if(is_stale, 1, 0)] FROM deal_facts
)
SELECT chart, label, unnest(metrics) AS metric, sort_position, unnest(amounts)::DOUBLE AS metric_value
FROM (SELECT *, (row_number() OVER (PARTITION BY chart ORDER BY amounts[1] DESC, label))::INT AS sort_position
FROM cells)
WHERE sort_position <= 500
