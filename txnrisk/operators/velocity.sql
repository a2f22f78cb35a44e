-- uses: canonical
-- Outbound profile per sender (no surrogate key).
SELECT orig_account_id AS account_id,
       CASE WHEN starts_with(orig_account_id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS account_type,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(count(DISTINCT dest_account_id) AS BIGINT) AS distinct_counterparties,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount_sent,
       CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount_sent,
       max(amount) AS max_amount_sent,
       min(step) AS first_step,
       max(step) AS last_step,
       max(step) - min(step) AS active_step_span,
       CAST(CAST((20000 * count(*) + greatest(max(step) - min(step), 1)) // (2 * greatest(max(step) - min(step), 1)) AS DECIMAL(20,0)) * 0.0001 AS DECIMAL(18,4)) AS avg_transactions_per_step
FROM canonical
GROUP BY orig_account_id
