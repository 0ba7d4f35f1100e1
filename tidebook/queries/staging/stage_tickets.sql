SELECT DISTINCT ON (id)
       id AS ticket_id, requester_email, lower(requester_email) AS normalized_email, assignee_id, subject,
       status AS ticket_status, priority, created_at, updated_at, solved_at
FROM support_tickets
ORDER BY updated_at DESC, solved_at DESC, status DESC, priority DESC, requester_email DESC, assignee_id DESC,
         subject DESC, created_at DESC
