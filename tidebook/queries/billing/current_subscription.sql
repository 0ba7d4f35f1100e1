-- uses: stage_subscriptions
SELECT DISTINCT ON (workspace_id) *, if(unit_amount > 0, unit_amount * seats_purchased, 0)::DECIMAL(18, 2) AS amount
FROM stage_subscriptions
WHERE workspace_id IS NOT NULL
ORDER BY created_at DESC, subscription_id DESC
