-- uses: user_identity
SELECT DISTINCT ON (normalized_email) normalized_email, contact_id, stitched_company_id AS company_id, match_method
FROM user_identity
WHERE is_link_pending AND NOT starts_with(contact_id, 'contact_')
ORDER BY user_id
