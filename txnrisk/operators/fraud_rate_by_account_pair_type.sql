-- uses: canonical
SELECT CASE WHEN starts_with(orig_account_id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS orig_account_type,
       CASE WHEN starts_with(dest_account_id, 'C') THEN 'CUSTOMER' ELSE 'MERCHANT' END AS dest_account_type,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(CAST((2000000 * count_if(is_fraud) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS fraud_rate_pct,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(28,2)) AS fraud_amount,
       CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount
FROM canonical GROUP BY 1, 2
