WITH counted AS (
    SELECT grain, date_trunc(grain, created_at::DATE)::DATE AS period_start, count(*) AS activities,
           count(*) FILTER (engagement_type = 'CALL') AS calls, count(*) FILTER (engagement_type = 'EMAIL') AS emails,
           count(*) FILTER (engagement_type = 'MEETING') AS meetings
    FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM crm_engagements)
    WHERE associated_company_id IS NOT NULL GROUP BY ALL
), periods AS (
    SELECT grain,
           unnest(generate_series(min(period_start), max(period_start), ('1 ' || grain)::INTERVAL))::DATE
               AS period_start
    FROM counted GROUP BY grain
)
SELECT grain, period_start, ifnull(activities, 0) AS total_activities, ifnull(calls, 0) AS total_calls,
       ifnull(emails, 0) AS total_emails, ifnull(meetings, 0) AS total_meetings
FROM periods LEFT JOIN counted USING (grain, period_start)
