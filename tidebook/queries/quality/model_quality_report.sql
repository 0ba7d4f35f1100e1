-- uses: stage_contacts, stage_tickets, stage_subscriptions, user_identity, crm_summary, deals_enriched
-- uses: billing_summary, product_summary, account_spine, support_summary, icp_score
WITH keys(name, key) AS (
    SELECT 'stage_contacts.contact_id', contact_id FROM stage_contacts
    UNION ALL SELECT 'stage_tickets.ticket_id', ticket_id FROM stage_tickets
    UNION ALL SELECT 'stage_subscriptions.subscription_id', subscription_id FROM stage_subscriptions
    UNION ALL SELECT 'user_identity.user_id', user_id FROM user_identity
    UNION ALL SELECT 'crm_summary.company_id', company_id FROM crm_summary
    UNION ALL SELECT 'deals_enriched.deal_id', deal_id FROM deals_enriched
    UNION ALL SELECT 'billing_summary.workspace_id', workspace_id FROM billing_summary
    UNION ALL SELECT 'product_summary.workspace_id', workspace_id FROM product_summary
    UNION ALL SELECT 'account_spine.account_id', account_id FROM account_spine
    UNION ALL SELECT 'support_summary.account_id', account_id FROM support_summary
    UNION ALL SELECT 'icp_score.account_id', account_id FROM icp_score
), key_counts AS (
    SELECT name, key, count(*) AS n FROM keys GROUP BY ALL
    UNION ALL SELECT unnest([
        'stage_contacts.contact_id', 'stage_tickets.ticket_id', 'stage_subscriptions.subscription_id',
        'user_identity.user_id', 'crm_summary.company_id', 'deals_enriched.deal_id', 'billing_summary.workspace_id',
        'product_summary.workspace_id', 'account_spine.account_id', 'support_summary.account_id',
        'icp_score.account_id']), NULL, 0
), per_model(name, n, filled, unlisted) AS (
    SELECT 'stage_contacts', count(*), MAP {'email': count(email)}, NULL FROM stage_contacts
    UNION ALL SELECT 'stage_tickets', count(*), MAP {'ticket_status': count(ticket_status)},
                     MAP {'ticket_status': count(*) FILTER (ticket_status NOT IN (
                              'new', 'open', 'pending', 'hold', 'solved', 'closed', 'deleted')),
                          'priority': count(*) FILTER (priority NOT IN ('urgent', 'high', 'normal', 'low'))}
              FROM stage_tickets
    UNION ALL SELECT 'stage_subscriptions', count(*),
                     MAP {'seats_purchased': count(seats_purchased),
                          'is_cancel_at_period_end': count(is_cancel_at_period_end)},
                     MAP {'subscription_status': count(*) FILTER (subscription_status NOT IN (
                         'active', 'trialing', 'past_due', 'canceled', 'incomplete', 'incomplete_expired', 'unpaid'))}
              FROM stage_subscriptions
    UNION ALL SELECT 'user_identity', count(*), MAP {'normalized_email': count(normalized_email)},
                     MAP {'match_method': count(*) FILTER (match_method NOT IN (
                         'direct_match', 'domain_match', 'unmatched'))}
              FROM user_identity
    UNION ALL SELECT 'billing_summary', count(*), MAP {'active_mrr': count(active_mrr), 'total_mrr': count(total_mrr)},
                     NULL
              FROM billing_summary
    UNION ALL SELECT 'crm_summary', count(*),
                     MAP {'open_deals_count': count(open_deals_count), 'won_deals_count': count(won_deals_count),
                          'stale_deals_count': count(stale_deals_count), 'lifetime_revenue': count(lifetime_revenue),
                          'weighted_open_value': count(weighted_open_value),
                          'total_activities': count(total_activities)}, NULL
              FROM crm_summary
    UNION ALL SELECT 'product_summary', count(*),
                     MAP {'total_product_events': count(total_product_events), 'total_users': count(total_users),
                          'activated_users': count(activated_users), 'activation_rate': count(activation_rate)}, NULL
              FROM product_summary
    UNION ALL SELECT 'support_summary', count(*),
                     MAP {'total_tickets': count(total_tickets), 'open_tickets': count(open_tickets),
                          'high_priority_tickets': count(high_priority_tickets)}, NULL
              FROM support_summary
    UNION ALL SELECT 'deals_enriched', count(*), MAP {'deal_amount': count(deal_amount)}, NULL FROM deals_enriched
    UNION ALL SELECT 'icp_score', count(*), NULL,
                     MAP {'account_segment': count(*) FILTER (account_segment NOT IN (
                              'Enterprise', 'Mid-Market', 'SMB', 'Trial/Free')),
                          'icp_tier': count(*) FILTER (icp_tier NOT IN ('High Fit', 'Medium Fit', 'Low Fit'))}
              FROM icp_score
), tallies(check_name, failures) AS (
    SELECT name || '.unique', count(key) FILTER (n > 1) FROM key_counts GROUP BY name
    UNION ALL SELECT name || '.not_null', sum(n) FILTER (key IS NULL) FROM key_counts GROUP BY name
    UNION ALL SELECT name || '.' || unnest(map_keys(filled)) || '.not_null', n - unnest(map_values(filled))
              FROM per_model
    UNION ALL SELECT name || '.' || unnest(map_keys(unlisted)) || '.accepted_values', unnest(map_values(unlisted))
              FROM per_model
)
SELECT check_name, if(check_name LIKE '%.subscription_status.%', 'warn', 'error') AS severity,
       failures::BIGINT AS failures, if(failures = 0, 'pass', severity) AS status
FROM tallies
