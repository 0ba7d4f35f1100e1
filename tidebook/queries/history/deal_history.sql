-- uses: object_versions
SELECT id AS deal_id, valid_from, valid_to, version_id, tracked[1] AS dealstage, tracked[2]::DECIMAL(18, 2) AS amount,
       tracked[3]::TIMESTAMPTZ AS closedate, tracked[4]::DECIMAL(5, 2) AS probability
FROM object_versions
WHERE resource = 'deals'
