-- uses: segments
SELECT t.type_name, b.amount_bucket, b.amount_bucket_sort_order, s.type_name IS NOT NULL AS present,
       s.total_transactions, s.fraud_rate_pct,
       CASE WHEN s.type_name IS NULL THEN NULL
            WHEN s.fraud_rate_pct IS NULL OR s.fraud_rate_pct <= 0 THEN 'none' WHEN s.fraud_rate_pct < 1 THEN 'low'
            WHEN s.fraud_rate_pct < 10 THEN 'moderate' WHEN s.fraud_rate_pct < 50 THEN 'high' ELSE 'extreme' END AS risk_tier
FROM (VALUES ('PAYMENT'), ('TRANSFER'), ('CASH_OUT'), ('CASH_IN'), ('DEBIT')) t(type_name)
CROSS JOIN (VALUES ('0-1K', 1), ('1K-10K', 2), ('10K-100K', 3), ('100K-1M', 4), ('1M+', 5)) b(amount_bucket, amount_bucket_sort_order)
LEFT JOIN segments s ON s.type_name = t.type_name AND s.amount_bucket = b.amount_bucket
