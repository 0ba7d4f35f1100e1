-- uses: stage_contacts
SELECT DISTINCT ON (lower(email)) lower(email) AS normalized_email, contact_id, company_id, updated_at
FROM stage_contacts
WHERE email IS NOT NULL
ORDER BY updated_at DESC, contact_id DESC
