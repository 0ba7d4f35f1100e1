-- uses: pql_intent, icp_score
SELECT i.account_id, i.workspace_id, intent_tier, icp_tier,
       coalesce(list_position(['HOT High Fit', 'HOT Medium Fit', 'HOT Low Fit', 'WARM High Fit', 'WARM Medium Fit'],
                              intent_tier || ' ' || icp_tier), if(icp_tier = 'Low Fit', 6, 7)) AS gtm_priority_rank,
       ['MUST WIN', 'ACTIVE', 'NOTIFY', 'HIGH POTENTIAL', 'NURTURE', 'MONITOR', 'INCUBATE'][gtm_priority_rank]
           AS gtm_priority,
       CASE WHEN gtm_priority_rank = 1 THEN 'Immediate Executive Outreach'
            WHEN gtm_priority_rank <= 3 THEN 'Sales Qualification Call'
            WHEN is_trial_expired_no_convert AND icp_tier <> 'Low Fit' THEN 'High-Priority CS Recovery'
            WHEN gtm_priority_rank = 4 THEN 'Personalized Demo Invite'
            ELSE 'Automated Nurture Sequence' END AS recommended_action
FROM pql_intent i
JOIN icp_score s ON s.account_id = i.account_id AND s.workspace_id IS NOT DISTINCT FROM i.workspace_id
