-- uses: canonical
SELECT dest_account_id AS account_id,
       CASE WHEN starts_with(dest_account_id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS account_type,
       CAST(count(*) AS BIGINT) AS total_received,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_received,
       CAST(count(DISTINCT orig_account_id) AS BIGINT) AS distinct_senders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount_received,
       CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount_received,
       max(amount) AS max_amount_received, min(step) AS first_step, max(step) AS last_step,
       max(step) - min(step) AS active_step_span
FROM canonical GROUP BY dest_account_id
