-- uses: segments
SELECT CAST(position AS INT) AS position, type_name, amount_bucket, fraud_amount, cumulative_fraud_amount,
       CASE WHEN total > 0 THEN CAST(CAST((2000000 * CAST(cumulative_fraud_amount * 100 AS HUGEINT) + CAST(total * 100 AS HUGEINT))
            // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS cumulative_share_pct
FROM (
  SELECT row_number() OVER w AS position, type_name, amount_bucket,
         CAST(coalesce(fraud_amount, 0) AS DECIMAL(28,2)) AS fraud_amount,
         CAST(sum(coalesce(fraud_amount, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS cumulative_fraud_amount,
         sum(coalesce(fraud_amount, 0)) OVER () AS total
  FROM segments
  WINDOW w AS (ORDER BY coalesce(fraud_amount, 0) DESC, type_name, amount_bucket_sort_order)
)
