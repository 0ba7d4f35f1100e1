SELECT id AS workspace_id, hubspot_company_id AS company_id, stripe_customer_id AS customer_id,
       name AS workspace_name, plan, seat_limit, created_at, trial_started_at, trial_ended_at, converted_at
FROM app_workspaces
