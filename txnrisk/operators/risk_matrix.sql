-- uses: segments
SELECT t.type_order, t.type_name,
       max(s.fraud_rate_pct) FILTER (WHERE s.amount_bucket = '0-1K') AS rate_0_1k,
       max(s.fraud_rate_pct) FILTER (WHERE s.amount_bucket = '1K-10K') AS rate_1k_10k,
       max(s.fraud_rate_pct) FILTER (WHERE s.amount_bucket = '10K-100K') AS rate_10k_100k,
       max(s.fraud_rate_pct) FILTER (WHERE s.amount_bucket = '100K-1M') AS rate_100k_1m,
       max(s.fraud_rate_pct) FILTER (WHERE s.amount_bucket = '1M+') AS rate_1m_plus
FROM (VALUES (1, 'PAYMENT'), (2, 'CASH_IN'), (3, 'DEBIT'), (4, 'TRANSFER'), (5, 'CASH_OUT')) t(type_order, type_name)
LEFT JOIN segments s ON s.type_name = t.type_name
GROUP BY t.type_order, t.type_name
