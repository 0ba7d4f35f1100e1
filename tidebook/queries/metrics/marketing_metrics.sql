-- uses: lead_funnel, first_touch_attribution
WITH funnel AS (
    SELECT utm_source, count(*) AS leads, count(*) FILTER (is_mql_or_beyond) AS mqls,
           count(*) FILTER (is_sql_or_beyond) AS sqls, count(*) FILTER (is_customer) AS customers,
           avg(lead_age_days) AS avg_lead_age
    FROM lead_funnel JOIN crm_companies ON hs_object_id = company_id GROUP BY utm_source
), revenue AS (
    SELECT acquisition_channel, count(DISTINCT account_id) AS attributed_accounts,
           sum(mrr)::DECIMAL(18, 2) AS attributed_mrr, sum(lifetime_revenue)::DECIMAL(18, 2) AS attributed_revenue,
           sum(won_deals_count)::BIGINT AS total_won_deals
    FROM first_touch_attribution GROUP BY acquisition_channel
)
SELECT revenue.*, ifnull(leads, 0) AS total_leads, ifnull(mqls, 0) AS total_mqls, ifnull(sqls, 0) AS total_sqls,
       ifnull(customers, 0) AS total_customers, avg_lead_age, sqls / nullif(mqls, 0) AS mql_to_sql_rate,
       customers / leads AS lead_to_customer_rate, customers / nullif(mqls, 0) AS mql_to_customer_rate
FROM revenue LEFT JOIN funnel ON utm_source IS NOT DISTINCT FROM acquisition_channel
