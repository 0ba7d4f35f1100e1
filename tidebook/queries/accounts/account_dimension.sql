-- uses: icp_score, account_health, seat_utilization, worst_payment_failure
SELECT s.* EXCLUDE (account_domain, is_primary), i.account_segment, i.icp_score, i.icp_tier,
       h.* EXCLUDE (account_id, workspace_id), (12 * h.mrr)::DECIMAL(18, 2) AS arr, w.seat_limit,
       ifnull(b.active_mrr, 0) AS active_mrr, b.current_plan, ifnull(b.is_payment_failing, 0) AS is_payment_failing,
       ifnull(b.is_churning_soon, 0) AS is_churning_soon, b.is_trial_at_risk IS TRUE AS is_trial_at_risk,
       b.first_payment_at, ifnull(u.seats_purchased, 0) AS seats_purchased, ifnull(u.seats_used, 0) AS seats_used,
       ifnull(u.seat_utilization, 0) AS seat_utilization, u.is_ready_for_upsell IS TRUE AS is_ready_for_upsell,
       u.is_downsell_risk IS TRUE AS is_downsell_risk, f.payment_failure_category,
       ifnull(p.total_users, 0) AS total_users, ifnull(p.activated_users, 0) AS activated_users,
       ifnull(p.total_product_events, 0) AS total_product_events, p.last_activity_at, p.is_pql IS TRUE AS is_pql,
       ifnull(c.won_deals_count, 0) AS won_deals_count, ifnull(c.lifetime_revenue, 0) AS lifetime_revenue,
       ifnull(c.weighted_open_value, 0) AS weighted_open_value, ifnull(c.total_activities, 0) AS total_activities,
       c.last_engagement_at, ifnull(t.total_tickets, 0) AS total_tickets,
       ifnull(t.high_priority_tickets, 0) AS high_priority_tickets, t.avg_resolution_hours
FROM account_spine s
JOIN icp_score i ON i.account_id = s.account_id AND i.workspace_id IS NOT DISTINCT FROM s.workspace_id
JOIN account_health h ON h.account_id = s.account_id AND h.workspace_id IS NOT DISTINCT FROM s.workspace_id
LEFT JOIN app_workspaces w ON w.id = s.workspace_id
LEFT JOIN billing_summary b ON b.workspace_id = s.workspace_id
LEFT JOIN seat_utilization u ON u.workspace_id = s.workspace_id
LEFT JOIN worst_payment_failure f ON f.workspace_id = s.workspace_id
LEFT JOIN product_summary p ON p.workspace_id = s.workspace_id
LEFT JOIN crm_summary c ON c.company_id = s.company_id
LEFT JOIN support_summary t ON t.account_id = s.account_id
