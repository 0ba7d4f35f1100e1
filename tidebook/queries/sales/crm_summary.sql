WITH records AS (
    SELECT *, dealstage = 'closedwon' AS won, dealstage NOT IN ('closedwon', 'closedlost') AS running FROM crm_deals
    UNION ALL BY NAME SELECT * FROM crm_engagements
)
SELECT associated_company_id AS company_id, count(hs_object_id) AS total_deals,
       count(*) FILTER (running) AS open_deals_count, count(*) FILTER (won) AS won_deals_count,
       count(*) FILTER (dealstage = 'closedlost') AS lost_deals_count,
       count(*) FILTER (running AND DATE '2025-06-30' - createdate::DATE > 90) AS stale_deals_count,
       coalesce(sum(amount) FILTER (won), 0)::DECIMAL(18, 2) AS lifetime_revenue,
       max(closedate) FILTER (won) AS last_won_at,
       avg(closedate::DATE - createdate::DATE) FILTER (won AND closedate > createdate) AS avg_days_to_close_won,
       (coalesce(sum(amount * hs_deal_stage_probability) FILTER (running), 0) * 0.01)::DECIMAL(24, 6)
           AS weighted_open_value,
       count(hs_engagement_id) AS total_activities, count(*) FILTER (engagement_type = 'CALL') AS call_count,
       count(*) FILTER (engagement_type = 'EMAIL') AS email_count,
       count(*) FILTER (engagement_type = 'MEETING') AS meeting_count, max(created_at) AS last_engagement_at
FROM records
WHERE associated_company_id IS NOT NULL
GROUP BY 1
