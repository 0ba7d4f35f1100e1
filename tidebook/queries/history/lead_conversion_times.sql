-- uses: company_history
WITH reached AS (
    SELECT company_id, min(valid_from) FILTER (lifecyclestage = 'lead') AS lead_at,
           min(valid_from) FILTER (lifecyclestage = 'marketingqualifiedlead') AS mql_at,
           min(valid_from) FILTER (lifecyclestage = 'salesqualifiedlead') AS sql_at,
           min(valid_from) FILTER (lifecyclestage = 'customer') AS customer_at
    FROM company_history GROUP BY company_id
)
SELECT company_id, utm_source, utm_campaign, lead_at, mql_at, sql_at, customer_at,
       if(mql_at >= lead_at, mql_at::DATE - lead_at::DATE, NULL)::INT AS days_lead_to_mql,
       if(sql_at >= mql_at, sql_at::DATE - mql_at::DATE, NULL)::INT AS days_mql_to_sql,
       if(customer_at >= sql_at, customer_at::DATE - sql_at::DATE, NULL)::INT AS days_sql_to_customer,
       if(customer_at >= lead_at, customer_at::DATE - lead_at::DATE, NULL)::INT AS days_lead_to_customer
FROM reached LEFT JOIN crm_companies ON hs_object_id = company_id
