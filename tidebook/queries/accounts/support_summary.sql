-- uses: stage_tickets, user_identity
SELECT account_id, count(*) AS total_tickets, count(*) FILTER (ticket_status IN ('new', 'open', 'pending'))
       AS open_tickets,
       count(*) FILTER (priority IN ('urgent', 'high')) AS high_priority_tickets,
       avg(floor(epoch(solved_at) / 3600) - floor(epoch(created_at) / 3600)) FILTER (solved_at > created_at)
           AS avg_resolution_hours,
       max(created_at) AS last_ticket_at
FROM stage_tickets
JOIN (SELECT DISTINCT normalized_email, account_id FROM user_identity WHERE account_id IS NOT NULL)
    USING (normalized_email)
GROUP BY account_id
