-- uses: product_activation
SELECT account_id, workspace_id, total_product_events, is_pql, is_trial_expired_no_convert,
       if(has_connected_git AND total_product_events >= 50, 'HOT',
          if(has_started_sprint AND total_product_events >= 10, 'WARM', 'COLD')) AS intent_tier,
       if(has_connected_git, 'Activated (Git Connected)',
       if(has_started_sprint, 'Started (Sprint Started)', 'Signed Up'))
           AS activation_milestone,
       if(trial_ended_at IS NULL, NULL, greatest(trial_ended_at::DATE - DATE '2025-06-30', 0))::INT
           AS days_until_trial_expires
FROM product_activation
WHERE NOT is_converted
