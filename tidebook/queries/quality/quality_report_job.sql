-- uses: account_spine
WITH repeated(name, failures) AS (
    SELECT 'crm_companies.hs_object_id', count(*)
    FROM (SELECT 1 FROM crm_companies GROUP BY hs_object_id HAVING count(*) > 1)
    UNION ALL SELECT 'crm_deals.hs_object_id', count(*)
              FROM (SELECT 1 FROM crm_deals GROUP BY hs_object_id HAVING count(*) > 1)
    UNION ALL SELECT 'crm_engagements.hs_engagement_id', count(*)
              FROM (SELECT 1 FROM crm_engagements GROUP BY hs_engagement_id HAVING count(*) > 1)
    UNION ALL SELECT 'app_workspaces.id', count(*) FROM (SELECT 1 FROM app_workspaces GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'app_users.id', count(*) FROM (SELECT 1 FROM app_users GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'product_events.id', count(*) FROM (SELECT 1 FROM product_events GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'billing_subscriptions.id', count(*)
              FROM (SELECT 1 FROM billing_subscriptions GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'billing_invoices.id', count(*)
              FROM (SELECT 1 FROM billing_invoices GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'billing_payments.id', count(*)
              FROM (SELECT 1 FROM billing_payments GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'account_spine.account_id', count(*)
              FROM (SELECT 1 FROM account_spine GROUP BY account_id HAVING count(*) > 1)
), per_table(name, nulls, unlisted) AS (
    SELECT 'crm_companies', MAP {'domain': count(*) - count(domain), 'name': count(*) - count(name)},
           MAP {'lifecyclestage': count(*) FILTER (lifecyclestage NOT IN (
                    'subscriber', 'lead', 'marketingqualifiedlead', 'salesqualifiedlead', 'opportunity', 'customer',
                    'evangelist', 'other')),
                'hs_lead_status': count(*) FILTER (hs_lead_status NOT IN (
                    'NEW', 'OPEN', 'IN_PROGRESS', 'ATTEMPTED_TO_CONTACT', 'CONNECTED', 'BAD_TIMING', 'UNQUALIFIED'))}
    FROM crm_companies
    UNION ALL SELECT 'crm_contacts', MAP {'email': count(*) - count(email)}, NULL FROM crm_contacts
    UNION ALL SELECT 'crm_deals', MAP {'dealstage': count(*) - count(dealstage)}, NULL FROM crm_deals
    UNION ALL SELECT 'crm_engagements', NULL,
                     MAP {'engagement_type': count(*) FILTER (engagement_type NOT IN ('CALL', 'EMAIL', 'MEETING'))}
              FROM crm_engagements
    UNION ALL SELECT 'app_workspaces', MAP {'name': count(*) - count(name)}, NULL FROM app_workspaces
    UNION ALL SELECT 'app_users',
                     MAP {'workspace_id': count(*) - count(workspace_id), 'email': count(*) - count(email),
                          'role': count(*) - count(role)},
                     MAP {'role': count(*) FILTER (role NOT IN ('admin', 'member', 'viewer', 'billing', 'owner'))}
              FROM app_users
    UNION ALL SELECT 'product_events', MAP {'event_name': count(*) - count(event_name)}, NULL FROM product_events
    UNION ALL SELECT 'billing_subscriptions',
                     MAP {'quantity': count(*) - count(quantity),
                          'metadata__workspace_id': count(*) - count(metadata.workspace_id)},
                     MAP {'status': count(*) FILTER (status NOT IN (
                         'active', 'trialing', 'past_due', 'canceled', 'incomplete', 'incomplete_expired', 'unpaid'))}
              FROM billing_subscriptions
    UNION ALL SELECT 'billing_invoices', NULL,
                     MAP {'status': count(*) FILTER (status NOT IN ('draft', 'open', 'paid', 'uncollectible', 'void'))}
              FROM billing_invoices
    UNION ALL SELECT 'billing_payments', NULL,
                     MAP {'status': count(*) FILTER (status NOT IN (
                         'requires_payment_method', 'requires_confirmation', 'requires_action', 'processing',
                         'succeeded', 'canceled', 'failed'))}
              FROM billing_payments
    UNION ALL SELECT 'support_tickets',
                     MAP {'requester_email': count(*) - count(requester_email), 'status': count(*) - count(status)},
                     MAP {'status': count(*) FILTER (status NOT IN (
                              'new', 'open', 'pending', 'hold', 'solved', 'closed', 'deleted')),
                          'priority': count(*) FILTER (priority NOT IN ('urgent', 'high', 'normal', 'low'))}
              FROM support_tickets
), tallies(check_name, severity, failures) AS (
    SELECT name || '.unique', 'error', failures FROM repeated
    UNION ALL
    SELECT name || '.' || unnest(map_keys(nulls)) || '.not_null', 'error', unnest(map_values(nulls)) FROM per_table
    UNION ALL
    SELECT name || '.' || unnest(map_keys(unlisted)) || '.accepted_values', if(name LIKE 'billing%', 'warn', 'error'),
           unnest(map_values(unlisted))
    FROM per_table
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM tallies
