SELECT DISTINCT ON (hs_object_id)
       hs_object_id AS contact_id, associated_company_id AS company_id, firstname AS first_name,
       lastname AS last_name, email, lower(trim(email, ' ')) AS normalized_email, jobtitle AS job_title,
       hs_lead_status AS lead_status, is_enriched, createdate AS created_at, lastmodifieddate AS updated_at
FROM crm_contacts
ORDER BY lastmodifieddate DESC, createdate DESC, associated_company_id DESC, firstname DESC, lastname DESC,
         email DESC, jobtitle DESC, hs_lead_status DESC, linkedin_url DESC, is_enriched DESC
