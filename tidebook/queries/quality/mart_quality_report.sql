-- uses: account_dimension, pql_signals, mrr_waterfall
WITH months AS (
    SELECT sum(mrr) - lag(sum(mrr)) OVER (ORDER BY month_date) AS growth,
           sum(if(mrr_movement_type = 'retained', 0, mrr_change_amount)) AS explained
    FROM mrr_waterfall GROUP BY month_date
), tallies(counts) AS (
    SELECT MAP {
        'churned_not_canceled': count(*) FILTER (health_status = 'Churned' AND subscription_status <> 'canceled'),
        'healthy_with_risk': count(*) FILTER (health_status = 'Healthy'
                                              AND (is_payment_failing = 1 OR open_tickets > 5 OR is_low_engagement)),
        'failing_but_healthy': count(*) FILTER (health_status = 'Healthy' AND is_payment_failing = 1),
        'icp_range': count(*) FILTER (icp_score < 0 OR icp_score > 100),
        'mrr_arr': count(*) FILTER (mrr < 0 OR abs(arr - 12 * mrr) > 1),
        'no_identity': count(*) - count(coalesce(company_id, workspace_id)),
        'pql_without_events': count(*) FILTER (is_pql AND total_product_events = 0),
        'seat_limit': count(*) FILTER (seats_used > seat_limit),
        'account_dimension.account_id.not_null': count(*) - count(account_id),
        'account_dimension.mrr.not_null': count(*) - count(mrr),
        'account_dimension.arr.not_null': count(*) - count(arr),
        'account_dimension.health_status.not_null': count(*) - count(health_status),
        'account_dimension.health_reason.accepted_values': count(*) FILTER (health_reason NOT IN (
            'Not a Customer', 'Churned', 'Payment Failing', 'Support Critical', 'Low Engagement', 'Expansion Target',
            'Healthy')),
        'account_dimension.health_status.accepted_values':
            count(*) FILTER (health_status NOT IN ('Not a Customer', 'Churned', 'At Risk', 'Healthy')),
        'account_dimension.account_segment.accepted_values':
            count(*) FILTER (account_segment NOT IN ('Enterprise', 'Mid-Market', 'SMB', 'Trial/Free')),
        'account_dimension.icp_tier.accepted_values':
            count(*) FILTER (icp_tier NOT IN ('High Fit', 'Medium Fit', 'Low Fit'))}
    FROM account_dimension
    UNION ALL
    SELECT MAP {
        'user_dimension.global_user_id.not_null': count(*) - count(global_user_id),
        'user_dimension.match_method.accepted_values':
            count(*) FILTER (match_method NOT IN ('direct_match', 'domain_match', 'unmatched'))}
    FROM user_dimension
    UNION ALL
    SELECT MAP {
        'pql_signals.gtm_priority.not_null': count(*) - count(gtm_priority),
        'pql_signals.intent_tier.accepted_values': count(*) FILTER (intent_tier NOT IN ('HOT', 'WARM', 'COLD')),
        'pql_signals.gtm_priority.accepted_values': count(*) FILTER (gtm_priority_rank NOT BETWEEN 1 AND 7)}
    FROM pql_signals
    UNION ALL
    SELECT MAP {
        'mrr_waterfall.account_id.not_null': count(*) - count(account_id),
        'mrr_waterfall.month_date.not_null': count(*) - count(month_date),
        'mrr_waterfall.mrr.not_null': count(*) - count(mrr),
        'mrr_waterfall.mrr_movement_type.accepted_values': count(*) FILTER (mrr_movement_type NOT IN (
            'new', 'expansion', 'contraction', 'churn', 'resurrection', 'retained')),
        'mrr_waterfall.waterfall_id.unique':
            (SELECT count(*) FROM (SELECT 1 FROM mrr_waterfall GROUP BY waterfall_id HAVING count(*) > 1)),
        'waterfall_balance': (SELECT count(*) FROM months WHERE abs(growth - explained) > 100)}
    FROM mrr_waterfall
)
SELECT check_name, if(check_name IN ('pql_without_events', 'seat_limit'), 'warn', 'error') AS severity, failures,
       if(failures = 0, 'pass', severity) AS status
FROM (SELECT unnest(map_keys(counts)) AS check_name, unnest(map_values(counts)) AS failures FROM tallies)
