-- uses: deal_history
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id ORDER BY valid_from) AS n FROM deal_history
), revisions AS (
    SELECT this.deal_id, max(this.n) AS n,
           count(prior.n) FILTER (this.amount IS DISTINCT FROM prior.amount) AS amount_revisions,
           count(prior.n) FILTER (this.closedate IS DISTINCT FROM prior.closedate) AS closedate_revisions
    FROM numbered this LEFT JOIN numbered prior ON prior.deal_id = this.deal_id AND prior.n = this.n - 1
    GROUP BY this.deal_id
)
SELECT r.deal_id, z.dealstage AS last_stage, a.amount AS first_amount, z.amount AS last_amount,
       z.amount::DECIMAL(19, 2) - a.amount AS amount_change, amount_revisions, a.closedate AS first_closedate,
       z.closedate AS last_closedate, (z.closedate::DATE - a.closedate::DATE)::INT AS slip_days, closedate_revisions
FROM revisions r
JOIN numbered a ON a.deal_id = r.deal_id AND a.n = 1
JOIN numbered z ON z.deal_id = r.deal_id AND z.n = r.n
