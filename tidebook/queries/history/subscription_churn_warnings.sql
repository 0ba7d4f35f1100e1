-- uses: subscription_history
WITH firsts AS (
    SELECT subscription_id, min(valid_from) FILTER (status = 'past_due') AS past_due_at,
           min(valid_from) FILTER (cancel_at_period_end) AS cancel_flag_at,
           min(valid_from) FILTER (status = 'canceled') AS canceled_at
    FROM subscription_history GROUP BY subscription_id
)
SELECT firsts.*,
       if(least(past_due_at, cancel_flag_at) >= canceled_at, NULL, least(past_due_at, cancel_flag_at)) AS warned_at,
       (canceled_at::DATE - warned_at::DATE)::INT AS notice_days, status AS current_status,
       coalesce(status = 'past_due' OR cancel_at_period_end AND status IS DISTINCT FROM 'canceled', false)
           AS is_warning_now
FROM firsts LEFT JOIN (FROM subscription_history WHERE valid_to IS NULL) USING (subscription_id)
