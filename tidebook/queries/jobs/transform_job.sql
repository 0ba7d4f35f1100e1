-- uses: account_dimension, arr_movements, unit_economics, subscription_facts, first_touch_attribution, lead_funnel
-- uses: weekly_feature_usage, pql_signals, trial_conversion, deal_facts, date_dimension, sales_activities
SELECT table_name, row_count, control_total::DECIMAL(24, 2) AS control_total
FROM (
    SELECT 'account_dimension', count(*), ifnull(sum(mrr), 0) FROM account_dimension
    UNION ALL SELECT 'account_health', count(*), ifnull(sum(mrr_at_risk), 0) FROM account_health
    UNION ALL SELECT 'mrr_waterfall', count(*), ifnull(sum(mrr), 0) FROM mrr_waterfall
    UNION ALL SELECT 'arr_movements', count(*), ifnull(sum(current_arr), 0) FROM arr_movements
    UNION ALL SELECT 'revenue_retention', count(*), ifnull(sum(ending_mrr), 0) FROM revenue_retention
    UNION ALL SELECT 'subscription_facts', count(*), ifnull(sum(mrr_amount), 0) FROM subscription_facts
    UNION ALL SELECT 'unit_economics', count(*), ifnull(sum(total_segment_mrr), 0) FROM unit_economics
    UNION ALL SELECT 'first_touch_attribution', count(*), ifnull(sum(lifetime_revenue), 0) FROM first_touch_attribution
    UNION ALL SELECT 'lead_funnel', count(*), ifnull(sum(current_mrr), 0) FROM lead_funnel
    UNION ALL SELECT 'weekly_feature_usage', count(*), ifnull(sum(total_events), 0) FROM weekly_feature_usage
    UNION ALL SELECT 'product_activation', count(*), ifnull(sum(total_users), 0) FROM product_activation
    UNION ALL SELECT 'pql_signals', count(*), ifnull(sum(gtm_priority_rank), 0) FROM pql_signals
    UNION ALL SELECT 'trial_conversion', count(*), ifnull(sum(successful_payments), 0) FROM trial_conversion
    UNION ALL SELECT 'deal_facts', count(*), ifnull(sum(deal_amount), 0) FROM deal_facts
    UNION ALL SELECT 'user_dimension', count(*), NULL FROM user_dimension
    UNION ALL SELECT 'date_dimension', count(*), NULL FROM date_dimension
    UNION ALL SELECT 'sales_activities', count(*), NULL FROM sales_activities
) totals(table_name, row_count, control_total)
