-- uses: pql_signals
SELECT DISTINCT ON (contact_id) contact_id, u.email, s.* EXCLUDE (account_id)
FROM app_users u
JOIN user_identity i ON i.user_id = u.id
JOIN pql_signals s ON s.workspace_id = u.workspace_id
WHERE u.role = 'owner' AND intent_tier <> 'COLD' AND NOT starts_with(contact_id, 'contact_')
ORDER BY gtm_priority_rank, u.id
