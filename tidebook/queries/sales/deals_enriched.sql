WITH aged AS (SELECT *, (DATE '2025-06-30' - createdate::DATE)::INT AS age FROM crm_deals)
SELECT hs_object_id AS deal_id, associated_company_id AS company_id, dealstage AS deal_stage,
       coalesce(amount, 0) AS deal_amount, coalesce(hs_deal_stage_probability, 0)::DECIMAL(5, 2) AS win_probability,
       (deal_amount::DECIMAL(24, 2) * win_probability * 0.01)::DECIMAL(24, 6) AS weighted_amount,
       dealstage = 'closedwon' AS is_won, dealstage = 'closedlost' AS is_lost, NOT (is_won OR is_lost) AS is_open,
       if(closedate > createdate, closedate::DATE - createdate::DATE, NULL)::INT AS days_to_close,
       if(is_open, age, NULL) AS days_open, if(age <= 90, false, is_open) AS is_stale,
       CASE WHEN is_won OR is_lost THEN 'Closed' WHEN age <= 30 THEN '0-30 days' WHEN age <= 60 THEN '31-60 days'
            WHEN age <= 90 THEN '61-90 days' ELSE '90+ days (Stale)' END AS deal_age_bucket
FROM aged
