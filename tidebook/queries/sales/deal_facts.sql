-- uses: deals_enriched, account_dimension
SELECT deal_id, deal_stage, deal_amount, weighted_amount, is_won, is_stale, days_to_close, deal_age_bucket,
       account_id, company_name, account_segment, mrr AS account_current_mrr, health_status AS account_health_status,
       (SELECT avg(days_to_close) FROM deals_enriched WHERE is_won) AS avg_won_days_to_close
FROM deals_enriched
LEFT JOIN (SELECT DISTINCT ON (account_id) * FROM account_dimension ORDER BY workspace_id) USING (company_id)
