-- uses: canonical
SELECT type_name, amount_bucket, amount_bucket_sort_order,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(CAST((2000000 * count_if(is_fraud) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS fraud_rate_pct,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(28,2)) AS fraud_amount,
       CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount
FROM (
  SELECT *,
         CASE WHEN amount < 1000 THEN '0-1K' WHEN amount < 10000 THEN '1K-10K' WHEN amount < 100000 THEN '10K-100K'
              WHEN amount < 1000000 THEN '100K-1M' ELSE '1M+' END AS amount_bucket,
         CASE WHEN amount < 1000 THEN 1 WHEN amount < 10000 THEN 2 WHEN amount < 100000 THEN 3
              WHEN amount < 1000000 THEN 4 ELSE 5 END AS amount_bucket_sort_order
  FROM canonical
)
GROUP BY type_name, amount_bucket, amount_bucket_sort_order
