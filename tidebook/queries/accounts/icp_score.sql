-- uses: account_spine, billing_summary
WITH scored AS (
    SELECT account_id, workspace_id, coalesce(total_mrr, 0) AS mrr,
           ['Trial/Free', 'SMB', 'Mid-Market', 'Enterprise']
               [1 + (mrr > 0)::INT + (12 * mrr >= 10000)::INT + (12 * mrr >= 50000)::INT] AS account_segment,
           if(industry IN ('SaaS', 'Technology', 'Fintech', 'Software'), 40,
              if(industry IN ('Ecommerce', 'Healthcare', 'Consulting'), 20, 5))
               + if(account_segment = 'Enterprise', 40, if(account_segment = 'Mid-Market', 20, 5))
               + if(mrr > 1000, 20, if(mrr > 500, 10, 0)) AS points
    FROM account_spine LEFT JOIN billing_summary USING (workspace_id)
)
SELECT * EXCLUDE (points), points AS icp_score,
       if(points >= 70, 'High Fit', if(points >= 30, 'Medium Fit', 'Low Fit')) AS icp_tier
FROM scored
