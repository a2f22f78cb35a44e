-- uses: segments
-- Shares rounded once, half up, in integer arithmetic on cents and counts.
SELECT type_name, amount_bucket,
       CASE WHEN sum(coalesce(fraud_amount, 0)) OVER () > 0 THEN
         CAST(CAST((2000000 * CAST(coalesce(fraud_amount, 0) * 100 AS HUGEINT) + CAST(sum(coalesce(fraud_amount, 0)) OVER () * 100 AS HUGEINT))
              // (2 * CAST(sum(coalesce(fraud_amount, 0)) OVER () * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS fraud_dollar_share_pct,
       CASE WHEN sum(fraud_transactions) OVER () > 0 THEN
         CAST(CAST((2000000 * fraud_transactions + sum(fraud_transactions) OVER ()) // (2 * sum(fraud_transactions) OVER ()) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS fraud_case_share_pct,
       CASE WHEN sum(total_transactions) OVER () > 0 THEN
         CAST(CAST((2000000 * total_transactions + sum(total_transactions) OVER ()) // (2 * sum(total_transactions) OVER ()) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(18,4)) END AS volume_share_pct
FROM segments
