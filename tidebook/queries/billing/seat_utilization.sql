-- uses: current_subscription
SELECT *, if(seats_purchased > 0, seats_used / seats_purchased, 0) AS seat_utilization,
       (seats_purchased > 0 AND 10 * seats_used >= 9 * seats_purchased) IS TRUE AS is_ready_for_upsell,
       (seats_purchased > 1 AND 10 * seats_used < 3 * seats_purchased) IS TRUE AS is_downsell_risk
FROM (
    SELECT s.workspace_id, s.seats_purchased, count(u.id) AS seats_used
    FROM current_subscription s LEFT JOIN app_users u ON u.workspace_id = s.workspace_id
    GROUP BY ALL
)
