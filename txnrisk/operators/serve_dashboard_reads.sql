-- uses: hourly, segments, velocity
WITH asked AS (
  SELECT DISTINCT regexp_replace(account_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{85}]+$', '', 'g') AS account_id
  FROM lookup_request
), risky AS (
  SELECT * FROM segments WHERE total_transactions >= 50
  ORDER BY fraud_rate_pct DESC, type_name, amount_bucket_sort_order LIMIT 5
)
SELECT 'kpis' AS endpoint, 'all' AS item, CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(sum(fraud_transactions) AS BIGINT) AS fraud_transactions, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM hourly
UNION ALL SELECT 'timeseries', CAST(step AS VARCHAR), total_transactions, fraud_transactions, total_amount FROM hourly
UNION ALL SELECT 'fraud_patterns', type_name || '|' || amount_bucket, total_transactions, fraud_transactions, total_amount FROM segments
UNION ALL SELECT 'top_risk', type_name || '|' || amount_bucket, total_transactions, fraud_transactions, total_amount FROM risky
UNION ALL SELECT 'velocity', account_id, total_transactions, fraud_transactions, total_amount_sent FROM velocity JOIN asked USING (account_id)
