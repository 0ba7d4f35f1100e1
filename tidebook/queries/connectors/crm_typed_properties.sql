-- uses: latest_items
SELECT id, p ->> 'dealname' AS dealname, p ->> 'dealstage' AS dealstage, try_cast(p ->> 'amount' AS DOUBLE) AS amount,
       try_cast(p ->> 'closedate' AS TIMESTAMPTZ) AS closedate,
       try_cast(p ->> 'hs_deal_stage_probability' AS DOUBLE) AS hs_deal_stage_probability,
       MAP {'true': true, 'false': false}[lower(p ->> 'is_renewal')] AS is_renewal,
       try_cast(p ->> 'seat_estimate' AS DOUBLE) AS seat_estimate, p ->> 'desk_phone' AS desk_phone
FROM (SELECT id, item -> '$.properties' AS p FROM latest_items WHERE connector = 'crm' AND resource = 'deals')
