-- uses: account_spine, primary_contacts
WITH domain_owner AS (
    SELECT DISTINCT ON (account_domain) * FROM account_spine
    WHERE account_domain NOT IN ('', 'freemail.example', 'postbox.example', 'webmail.example')
    ORDER BY account_id
)
SELECT u.id AS user_id, u.workspace_id, lower(u.email) AS normalized_email, c.contact_id,
       c.company_id AS crm_company_id, coalesce(own.account_id, d.account_id) AS account_id,
       if(own.account_id IS NULL, d.company_id, own.company_id) AS stitched_company_id,
       if(own.account_id IS NOT NULL, 'direct_match', if(d.account_id IS NULL, 'unmatched', 'domain_match'))
           AS match_method,
       c.contact_id IS NOT NULL AND stitched_company_id IS NOT NULL AND c.company_id IS NULL AS is_link_pending
FROM app_users u
LEFT JOIN primary_contacts c ON c.normalized_email = lower(u.email)
LEFT JOIN account_spine own ON own.workspace_id = u.workspace_id
LEFT JOIN domain_owner d ON d.account_domain = string_split(lower(u.email), '@')[2]
