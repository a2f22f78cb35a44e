-- uses: canonical
SELECT CASE grouping(type_name, amount_bucket) WHEN 0 THEN 'segment' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       type_name, amount_bucket,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count_if(is_fraud) AS BIGINT) AS fraud_transactions,
       CAST(CAST((2000000 * count_if(is_fraud) + greatest(count(*), 1)) // (2 * greatest(count(*), 1)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS fraud_rate_pct,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(28,2)) AS fraud_amount,
       CASE WHEN count(*) > 0 THEN CAST(CAST((2 * CAST(sum(amount) * 100 AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_amount
FROM (SELECT *, CASE WHEN amount < 1000 THEN '0-1K' WHEN amount < 10000 THEN '1K-10K' WHEN amount < 100000 THEN '10K-100K'
                     WHEN amount < 1000000 THEN '100K-1M' ELSE '1M+' END AS amount_bucket FROM canonical)
GROUP BY ROLLUP (type_name, amount_bucket)
