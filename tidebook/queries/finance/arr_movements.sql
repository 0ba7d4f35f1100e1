-- uses: mrr_waterfall, account_spine
SELECT account_id, month_date, waterfall_id AS arr_snapshot_id, company_name, mrr_movement_type AS arr_movement_type,
       (12 * previous_month_mrr)::DECIMAL(18, 2) AS previous_arr,
       (12 * mrr_change_amount)::DECIMAL(18, 2) AS arr_amount,
       (12 * mrr)::DECIMAL(18, 2) AS current_arr
FROM mrr_waterfall JOIN account_spine USING (account_id)
WHERE is_primary
