-- uses: hourly, segments, velocity
SELECT 'hourly' AS aggregate, CAST(step AS VARCHAR) AS item, total_transactions, fraud_transactions, total_amount, CAST(NULL AS BIGINT) AS distinct_counterparties FROM hourly
UNION ALL
SELECT 'segment', type_name || '|' || amount_bucket, total_transactions, fraud_transactions, total_amount, NULL FROM segments
UNION ALL
SELECT 'velocity', account_id, total_transactions, fraud_transactions, total_amount_sent, distinct_counterparties FROM velocity
