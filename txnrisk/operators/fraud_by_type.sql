-- uses: canonical
SELECT CAST(row_number() OVER (ORDER BY fraud_rate_pct DESC, type_name) AS INT) AS position, *
FROM (
  SELECT type_name,
         CAST(count(*) AS BIGINT) AS total_transactions,
         CAST(count_if(is_fraud) AS BIGINT) AS fraud_transactions,
         CAST(CAST((2000000 * count_if(is_fraud) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) AS fraud_rate_pct,
         CAST(sum(amount) FILTER (WHERE is_fraud) AS DECIMAL(28,2)) AS total_fraud_amount
  FROM canonical GROUP BY type_name
)
