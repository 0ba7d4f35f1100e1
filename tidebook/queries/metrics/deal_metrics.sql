-- uses: account_dimension, deals_enriched
SELECT industry, count(DISTINCT account_id) AS total_accounts, ifnull(sum(mrr), 0)::DECIMAL(18, 2) AS total_mrr,
       count(deal_id) AS total_deals, count(*) FILTER (is_won) AS won_deals, count(*) FILTER (is_lost) AS lost_deals,
       count(*) FILTER (is_stale) AS stale_deals, ifnull(sum(deal_amount), 0)::DECIMAL(18, 2) AS total_deal_value,
       ifnull(sum(weighted_amount), 0)::DECIMAL(24, 6) AS weighted_deal_value, avg(deal_amount) AS avg_deal_size,
       avg(days_to_close) AS avg_sales_cycle_days, avg(days_open) AS avg_days_open,
       won_deals / nullif(total_deals, 0) AS win_rate, stale_deals / nullif(total_deals, 0) AS stale_deal_rate
FROM (
    SELECT industry, account_id, mrr FROM account_dimension
    UNION ALL BY NAME
    SELECT industry, d.* FROM deals_enriched d LEFT JOIN crm_companies ON hs_object_id = company_id
)
GROUP BY industry
