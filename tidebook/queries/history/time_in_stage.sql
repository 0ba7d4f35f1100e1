-- uses: object_versions
SELECT if(resource = 'deals', 'deal', 'company') AS entity, id AS object_id, valid_from, tracked[1] AS stage,
       (ifnull(valid_to::DATE, DATE '2025-06-30') - valid_from::DATE)::INT AS days_in_version,
       valid_to IS NULL AS is_current,
       (sum(days_in_version) OVER (PARTITION BY resource, id, stage))::BIGINT AS total_days_in_stage
FROM object_versions
WHERE resource IN ('deals', 'companies')
