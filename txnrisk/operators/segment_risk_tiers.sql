-- uses: segments
SELECT type_name, amount_bucket, amount_bucket_sort_order, total_transactions, fraud_rate_pct,
       CASE WHEN fraud_rate_pct IS NULL OR fraud_rate_pct <= 0 THEN 'none' WHEN fraud_rate_pct < 1 THEN 'low'
            WHEN fraud_rate_pct < 10 THEN 'moderate' WHEN fraud_rate_pct < 50 THEN 'high' ELSE 'extreme' END AS risk_tier
FROM segments
