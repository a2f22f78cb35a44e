-- uses: canonical
-- Outbound profile per sender over the first 168 hours.
SELECT orig_account_id AS account_id, CAST(count(*) AS BIGINT) AS total_transactions, CAST(count_if(is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(count(DISTINCT dest_account_id) AS BIGINT) AS distinct_counterparties, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount_sent,
       max(amount) AS max_amount_sent, min(step) AS first_step, max(step) AS last_step
FROM canonical WHERE step BETWEEN 1 AND 168 GROUP BY orig_account_id
