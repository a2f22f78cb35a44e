-- uses: hourly
SELECT step, total_transactions, fraud_transactions, fraud_rate_pct, total_transactions < 50 AS low_confidence
FROM hourly WHERE fraud_rate_pct >= 100
