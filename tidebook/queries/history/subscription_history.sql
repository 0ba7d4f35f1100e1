-- uses: object_versions
SELECT id AS subscription_id, valid_from, valid_to, version_id, tracked[1] AS status, tracked[2] AS plan_id,
       tracked[3]::BIGINT AS unit_amount, tracked[4]::INT AS quantity, tracked[5]::BOOLEAN AS cancel_at_period_end
FROM object_versions
WHERE resource = 'Subscription'
