WITH raw AS (
    SELECT 'industry' AS field_name, industry AS raw_value, 'COMPUTER_SOFTWARE' AS fallback,
           list_filter(
               ['COMPUTER_SOFTWARE', 'FINANCIAL_SERVICES', 'HOSPITAL_HEALTH_CARE',
                'INFORMATION_TECHNOLOGY_AND_SERVICES', 'INSURANCE', 'LOGISTICS_AND_SUPPLY_CHAIN',
                'MANAGEMENT_CONSULTING', 'MEDIA_PRODUCTION', 'ONLINE_MEDIA', 'RETAIL'],
               lambda code: contains(code, upper(industry)) OR contains(upper(industry), code))[1] AS found
    FROM crm_companies
    UNION ALL
    SELECT 'dealstage', dealstage, 'appointmentscheduled', if(dealstage IN ('closedwon', 'closedlost'), dealstage, NULL)
    FROM crm_deals
    UNION ALL
    SELECT 'status', status, 'new', if(status IN ('new', 'open', 'pending', 'hold', 'solved', 'closed'), status, NULL)
    FROM support_tickets
    UNION ALL
    SELECT 'priority', priority, 'normal', if(priority IN ('low', 'normal', 'high', 'urgent'), priority, NULL)
    FROM support_tickets
)
SELECT field_name, raw_value, coalesce(found, fallback) AS conformed_value, found IS NULL AS used_default,
       count(*) AS row_count
FROM raw
GROUP BY ALL
